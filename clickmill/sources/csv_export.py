"""CSV exports that round-trip every value losslessly."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from clickmill.sources.tables import Table

# Multiline CSV files are not splittable, so cap the number of rows a single task has to read.
ROWS_PER_FILE = 1_000_000

# Escape embedded quotes by doubling them. Without the second option, a NUL character would also act as an escape.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_DIALECT = QUOTE_ESCAPE_OPTIONS | {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport(Table):
    """A table stored as standard CSV: minimal quoting, doubled quotes, empty strings as `""`, nulls as empty fields."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **_DIALECT, emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE
        )

    def _reader(self) -> DataFrameReader:
        # Strings equal to nullValue (`""` by default) are read as null, so use a random sentinel that matches no value.
        null_sentinel = uuid.uuid4().hex
        return self.spark.read.format("csv").options(
            **_DIALECT, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
        )
