"""Input tables. Each is a file or directory in the data directory, named `<table>.parquet`, `.csv` or `.json`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from leasetally.errors import MissingInputError
from leasetally.filesystem import Location

SCHEMAS = {
    "leases": """source_key string, period_end date, contract_id string, contract_name string,
        lease_status string, region string, expiry_date date, remarks string, received_at timestamp_ntz""",
    "workbooks": "file_path string, period_end date, received_at timestamp_ntz, file_bytes binary",
    "input_files": "file_path string, file_kind string, file_bytes binary",
    "office_workbooks": "file_path string, period_end date, received_at timestamp_ntz, file_bytes binary",
    "customer_map": "line_no bigint, source_key string, customer string",
    "split_rules": """source_key string, target_key string, name_prefixes array<string>,
        id_prefixes array<string>, negate boolean""",
    "regional_clients": "source_key string",
    "extra_items": """item_id bigint, period_end date, source_key string, description string,
        quantity string, entered_at timestamp_ntz""",
    "prices": "type_code string, invoice_description string, price decimal(18,4)",
    "price_changes": """change_id bigint, type_code string, invoice_description string,
        price decimal(18,4), changed_at timestamp_ntz""",
    "prior_detail": """type_code string, period_end date, customer string, line_type string,
        invoice_description string, quantity bigint, price decimal(18,4), total decimal(28,4)""",
    "corrections": """type_code string, period_end date, customer string, line_type string,
        invoice_description string, quantity bigint, price decimal(18,4), lm_quantity bigint,
        lm_price decimal(18,4), remove boolean, entered_at timestamp_ntz""",
}

# Formats in lookup order, with their reader options. Small, manually maintained tables are easier to edit as text.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
# By default, a file stream ignores files more than a week older than the newest file it has seen.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, filling missing columns with null."""
    return df.select(
        [
            (col(field.name) if field.name in df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return conform_to_schema(spark.range(1), schema).limit(0)


class Tables:
    """Loads tables from a data directory by name. A DataFrame passed by keyword overrides the table of that name."""

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._given = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        fmt = self._format(name)
        return self.spark.read.load(
            f"{self.folder}/{name}.{fmt}", fmt, SCHEMAS[name], **FORMATS[fmt]
        )

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **{**self._given, **overrides})

    def require(self, *names: str) -> None:
        """Check that the named tables exist, raising a single error that lists all missing ones."""
        if missing := [
            name
            for name in names
            if name not in self._given and not self._find_format(name)
        ]:
            raise self._missing(missing)

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read a table as a stream of its existing and future files.

        Unless limited by `options` such as maxFilesPerTrigger, a micro-batch includes all available files, so a large
        backlog is processed in a single merge.
        """
        fmt = self._format(name)
        path = f"{self.folder}/{name}.{fmt}"
        if Location(self.spark, path).is_file():
            # The file stream source only accepts a directory or a glob.
            path = f"{self.folder}/{{{name}}}.{fmt}"
        return self.spark.readStream.load(
            path, fmt, SCHEMAS[name], **(FORMATS[fmt] | STREAM_OPTIONS | options)
        )

    def _format(self, name: str) -> str:
        if fmt := self._find_format(name):
            return fmt
        raise self._missing([name])

    def _find_format(self, name: str) -> str | None:
        return next(
            (
                fmt
                for fmt in FORMATS
                if Location(self.spark, f"{self.folder}/{name}.{fmt}").exists()
            ),
            None,
        )

    def _missing(self, names: list[str]) -> MissingInputError:
        return MissingInputError(
            f"Input tables are missing from {self.folder}: {', '.join(names)}"
        )
