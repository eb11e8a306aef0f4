"""Small markets written in the list-file format, for tests."""

from pyspark.sql import functions as F

from tiematch.operators.prefs import mutual_edges
from tiematch.sources.list_files import read_pref_lines


def lines_df(spark, markets):
    """``markets``: {market_id: (men_text, women_text)}, lines separated by ';'."""
    rows = []
    for m, (men, women) in markets.items():
        for side, text in (("men", men), ("women", women)):
            for i, line in enumerate(t.strip() for t in text.split(";") if t.strip()):
                rows.append((m, side, i + 1, line))
    return spark.createDataFrame(rows, "market_id bigint, side string, line_no bigint, line string")


def market_edges(spark, markets):
    e = read_pref_lines(lines_df(spark, markets))
    men = e.where(F.col("side") == "men").drop("side")
    women = e.where(F.col("side") == "women").drop("side")
    return mutual_edges(men, women, ["market_id"])


def pairs_of(result):
    out = {}
    for r in result.pairs.collect():
        out.setdefault(r.market_id, set()).add((r.proposer_id, r.acceptor_id))
    return out


def rounds_of(result):
    return {r.market_id: r.rounds for r in result.market_rounds.collect()}
