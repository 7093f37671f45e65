"""Key-range options of the parallel JDBC read (the read itself needs a database server)."""

from salesmart.sources.jdbc import range_read_options


def test_ranges_start_above_the_mark():
    opts = range_read_options("id", 1, 1000, 400, 8)
    assert opts["partitionColumn"] == "id" and opts["lowerBound"] == "401" and opts["upperBound"] == "1001" and opts["numPartitions"] == "8"


def test_full_load_without_a_mark():
    opts = range_read_options("id", 5, 9, None, 8)
    assert opts["lowerBound"] == "5" and opts["upperBound"] == "10" and opts["numPartitions"] == "5"


def test_nothing_above_the_mark_or_empty_table_reads_with_one_connection():
    assert range_read_options("id", 1, 10, 10, 8) == {}
    assert range_read_options("id", None, None, None, 8) == {}
