"""Warehouse ETL job: reset the tables, stage both feeds and build the star schema."""
