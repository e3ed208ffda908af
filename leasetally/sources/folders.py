"""List folders as DataFrames of (file_path, address). Each file is opened only by the task that decodes it."""

from fnmatch import translate
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    last_day,
    lit,
    regexp_extract,
    substr,
    substring_index,
)

from leasetally.filesystem import Location
from leasetally.operators.joins import repartition_for_fanout, union_by_name
from leasetally.session import materialize
from leasetally.sources import task_files

FOLDERS_PER_TASK = 500
MONTH_FOLDER_PATTERN = r"(?:^|/)([0-9]{4}-(?:0[1-9]|1[0-2]))/"


class Folder:
    """Source for a single file, or for all files under a folder whose names match a glob, with relative paths."""

    description = "input folder"
    # Whether to always distribute the root's subfolders across tasks, even when there are only a few.
    large_subfolders = False

    def __init__(self, spark: SparkSession, path: str, pattern: str = "*"):
        self.spark = spark
        self._root = Location(spark, path).require(self.description)
        self._pattern = pattern

    def read(self) -> DataFrame:
        """List the matching files currently present, including empty and hidden ones. Lists subfolders in parallel."""
        root = str(self._root)
        file_name = substring_index("address", "/", -1)
        folders = self.spark.range(1, numPartitions=1).select(
            lit(root).alias("address")
        )
        if self._root.is_file():
            return folders.select(file_name.alias("file_path"), "address")
        listings = []
        while not listings or not folders.isEmpty():
            folders_per_task = (
                0 if self.large_subfolders and not listings else FOLDERS_PER_TASK
            )
            list_folders = partial(
                task_files.list_folders, folders_per_task=folders_per_task
            )
            partitioned_df = (
                repartition_for_fanout(folders, ["address"]) if listings else folders
            )
            listings.append(
                materialize(
                    partitioned_df.mapInArrow(list_folders, task_files.ENTRY_SCHEMA)
                )
            )
            folders = listings[-1].filter("is_folder")
        files = union_by_name(*listings).filter(
            ~col("is_folder") & file_name.rlike(rf"\A{translate(self._pattern)}")
        )
        return files.select(
            substr("address", lit(len(root) + 2)).alias("file_path"), "address"
        )


class Inbox(Folder):
    """Source for mailed exports, stored in one folder per billing month (`YYYY-MM`)."""

    description = "inbox folder"
    large_subfolders = True

    def read(self) -> DataFrame:
        """List files with `period_end` derived from their month folder, or null for files outside one."""
        month = regexp_extract("file_path", MONTH_FOLDER_PATTERN, 1).try_cast("date")
        return super().read().withColumn("period_end", last_day(month))
