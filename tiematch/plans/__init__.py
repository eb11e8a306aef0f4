"""End-to-end jobs and reports, each reading the tables of one data folder."""
