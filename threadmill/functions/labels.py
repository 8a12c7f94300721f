"""Format the lines of a recommendation report."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_header(author: Column) -> Column:
    """Format the header of an author's report, without a trailing newline."""
    return F.concat(F.lit("Recommendations for /u/"), author, F.lit(":"))


def report_entry(position: Column, subreddit: Column) -> Column:
    """Format the numbered line for one recommended community, without a trailing newline."""
    return F.concat(position.cast("string"), F.lit(": /r/"), subreddit)
