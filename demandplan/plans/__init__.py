"""End-to-end jobs over a folder of planning tables.

Each job takes a SparkSession and the folder holding the tables, reads what
it needs and returns a lazy DataFrame; nothing is collected.
"""
