"""Tables that readers always see whole: a change becomes visible at once or not at all.

A table is split by the values of a date column. Every change writes the rows of the dates it
touches to a new folder and then publishes a version: a small file that says which folder holds
each date. The newest version file is what readers follow. Data files are never changed or
removed, so a reader that has started keeps its version, earlier versions stay readable, and a
change that stops halfway leaves nothing that a reader could see. A change repeated after such a
stop starts again from the published version.

Versions share the folders of dates that did not change, so a small change to a long history
writes little.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.sources.sinks import replace_table

#: Folder of rows whose date is NULL, as Spark names it.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table under ``path``, split by the values of the date column ``day``."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark, self.path, self.day = spark, path.rstrip("/"), day

    def _at(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _files(self, folder: str) -> list[str]:
        path, fs = self._at(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _published(self) -> Iterable[dict]:
        """Version files, newest first. A file without its end is still being written and doesn't count."""
        for name in reversed(self._files("_versions")):
            path, fs = self._at(f"_versions/{name}")
            stream = fs.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("\n"):
                yield json.loads(text) | {"number": int(name)}

    def _publish(self, version: dict) -> None:
        """Makes ``version`` the newest. Fails if another writer has published since it was begun."""
        path, fs = self._at(f"_versions/{version['number']:012d}")
        out = fs.create(path, False)
        out.write(bytearray((json.dumps(version) + "\n").encode()))
        out.close()

    def _find(self, name: str | None) -> dict | None:
        """The newest version, or the newest of that name."""
        found = next((v for v in self._published() if name in (None, v["name"])), None)
        if name is not None and found is None:
            raise KeyError(f"{self.path} has no version {name}")
        return found

    def exists(self) -> bool:
        return self._find(None) is not None

    def versions(self) -> list[str]:
        """Names of all versions in the order in which they were last published."""
        return list(dict.fromkeys(v["name"] for v in self._published()))[::-1]

    def read(self, version: str | None = None, days: Iterable[date | None] | None = None) -> DataFrame:
        """The newest version or a named one; ``days`` limits it to some dates, whose folders alone are read."""
        found = self._find(version)
        if found is None:
            raise FileNotFoundError(f"nothing is published in {self.path}")
        schema = StructType.fromJson(found["schema"])
        wanted = found["folders"] if days is None else {str(d or NO_DATE) for d in days} & found["folders"].keys()
        paths = [f"{self.path}/{found['folders'][d]}/_day={d}" for d in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def unused_folders(self) -> list[str]:
        """Folders that only earlier versions read. Deleting them forgets those versions, which is left to housekeeping."""
        used = {f"{folder}/_day={day}" for day, folder in self._find(None)["folders"].items()}
        held = [f"data/{f}/{day}" for f in self._files("data") for day in self._files(f"data/{f}") if day.startswith("_day=")]
        return [f"{self.path}/{f}" for f in held if f not in used]

    def replace_days(self, rows: DataFrame, days: Iterable[date | None] | None, name: str | None = None) -> None:
        """Publishes a version in which ``rows`` stand for all rows of ``days``, or of the whole table for None.

        A date of ``days`` without rows disappears. The version is called ``name``, by default its number.
        """
        last = self._find(None) or {"number": 0, "folders": {}}
        folder = f"data/{uuid.uuid4().hex}"
        replace_table(rows.withColumn("_day", F.col(self.day).cast("string")), f"{self.path}/{folder}", ["_day"])
        gone = last["folders"].keys() if days is None else {str(d or NO_DATE) for d in days}
        folders = {d: f for d, f in last["folders"].items() if d not in gone}
        folders |= {f.removeprefix("_day="): folder for f in self._files(folder) if f.startswith("_day=")}
        number = last["number"] + 1
        self._publish({"number": number, "name": name or str(number), "schema": rows.schema.jsonValue(), "folders": folders})

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame], name: str | None = None) -> list[date | None]:
        """Merges rows into the dates they belong to, and returns these dates.

        ``combine`` reduces stored and incoming rows of the touched dates to the merged ones, for
        example to the latest per key. If it is idempotent, so is merging the same rows again.
        """
        days = [r[0] for r in incoming.select(self.day).distinct().collect()]  # one per day of data at most
        exists = self.exists()
        if days and exists:
            incoming = self.read(days=days).unionByName(incoming)
        if days or not exists:
            self.replace_days(combine(incoming), days, name)
        return days

    def switch_to(self, version: str) -> None:
        """Sends readers to a version published earlier. Later changes start from that one."""
        number = self._find(None)["number"] + 1
        self._publish(self._find(version) | {"number": number})
