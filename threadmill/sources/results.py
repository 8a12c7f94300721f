"""Result tables."""

from pyspark.sql import DataFrame

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    # Names may be empty or differ only in surrounding whitespace, and bodies may be multiline.
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": "\\N",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
RESULT_FORMATS = tuple(_FORMAT_OPTIONS)


def write_result(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a DataFrame to a path that must not already exist, and return it as read back."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {RESULT_FORMATS}, not {file_format!r}"
        )
    options = _FORMAT_OPTIONS[file_format]
    df.write.save(path, format=file_format, mode="errorifexists", **options)
    return df.sparkSession.read.load(
        path, format=file_format, schema=df.schema, **options
    )
