"""Parquet folders that several jobs append to, merge and read at the same time.

- A load writes into a folder of its own and moves the finished files into the
  table. Loads never touch each other's files, and a stopped one leaves no rows
  or is finished by the next.
- Ids are reserved in blocks before rows are written.
- Small files are merged into large ones beside the old ones. One record, which
  appears as a whole, says from then on which files count. Until then, and in
  plain reads of the folder, the old files do.

Nothing that an earlier run has written is deleted. ``replaced_files`` names the
files that a cleaning job may remove once no reader is left from before the merge.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder in any store that Spark's file systems reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.at = spark._jvm, path
        self.store = self.place("").getFileSystem(spark._jsc.hadoopConfiguration())

    def place(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.at}/{name}" if name else self.at)

    def sizes(self, name: str = "") -> dict[str, int]:
        """Names and sizes of what lies in a subfolder; nothing if it is absent."""
        try:
            return {x.getPath().getName(): x.getLen() for x in self.store.listStatus(self.place(name))}
        except Exception as error:
            if re.search("FileNotFoundException|NotDirectoryException", str(error)):
                return {}
            raise

    def move(self, name: str, to: str) -> None:
        """Move a file, unless another job has just done so."""
        try:
            self.store.rename(self.place(name), self.place(to))
        except Exception as error:
            if "FileNotFoundException" not in str(error):
                raise

    def read(self, name: str) -> str:
        stream = self.store.open(self.place(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Make a file with its whole text at once; False if another one has that name."""
        folder, _, last = name.rpartition("/")
        written = f"{folder}/.{last}-{uuid.uuid4().hex}"
        stream = self.store.create(self.place(written), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self.store.getUri().getScheme() != "file":
            # A rename is one step there, and fails on a name that is taken.
            made = self.store.rename(self.place(written), self.place(name))
        else:
            # A local rename would replace the other file; a link doesn't.
            files = [self.jvm.java.io.File(self.place(x).toUri().getPath()).toPath() for x in (name, written)]
            try:
                self.jvm.java.nio.file.Files.createLink(*files)
                made = True
            except Exception as error:
                if "FileAlreadyExistsException" not in str(error):
                    raise
                made = False
        if self.store.exists(self.place(written)):
            self.store.delete(self.place(written), False)
        return made

    def newest(self, name: str) -> tuple[int, str]:
        """Number and text of the last record in a subfolder, (0, '') if there is none."""
        numbers = [int(x) for x in self.sizes(name) if x.isdigit()]
        return (max(numbers), self.read(f"{name}/{max(numbers):09d}")) if numbers else (0, "")

    def add(self, name: str, number: int, text: str) -> bool:
        """Write record ``number`` of a subfolder unless it is there."""
        return self.create(f"{name}/{number:09d}", text)


def _parts(files: dict[str, int]) -> dict[str, int]:
    """Those files that Spark reads as data."""
    return {name: size for name, size in files.items() if name[0] not in "._"}


# ---------------------------------------------------------------- appending


def finish_appends(spark: SparkSession, path: str) -> None:
    """Move the files of loads that were written whole, but stopped before all of them were in the table."""
    folder = Folder(spark, path)
    for load in folder.sizes("_loads"):
        files = folder.sizes(f"_loads/{load}")
        if "_SUCCESS" in files:
            for name in sorted(_parts(files)):
                folder.move(f"_loads/{load}/{name}", f"{load}-{name}")


def is_appended(spark: SparkSession, path: str, load: str) -> bool:
    """Whether a load with this name has been written whole. Its last files may still have to be moved."""
    folder = Folder(spark, path)
    return any("_SUCCESS" in folder.sizes(f"_loads/{x}") for x in folder.sizes("_loads") if x.rpartition("-")[0] == load)


def append_rows(rows: DataFrame, path: str, load: str | None = None) -> bool:
    """Append ``rows`` to the Parquet folder at ``path``; True if they were added now.

    A load that is given a name is added once, however often it is run. Other
    jobs may append at the same time.
    """
    spark = rows.sparkSession
    finish_appends(spark, path)
    if load is not None and is_appended(spark, path, load):
        return False
    own = f"{load or 'load'}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/_loads/{own}")
    finish_appends(spark, path)
    if load is None:
        # The name is never asked for again, so this run's own empty folder can go.
        folder = Folder(spark, path)
        folder.store.delete(folder.place(f"_loads/{own}"), True)
    return True


def reserve_ids(spark: SparkSession, path: str, count: int, above: int) -> int:
    """Reserve ``count`` ids for this caller alone; they follow the id returned, which is at least ``above``."""
    folder = Folder(spark, path)
    while True:
        number, last = folder.newest("_ids")
        base = max(int(last or 0), above)
        if folder.add("_ids", number + 1, str(base + count)):
            return base


# ---------------------------------------------------------------- merging small files


@dataclass
class Merged:
    """What a merge did: the table's data files before and after, and how many were replaced."""

    files_before: int
    files_after: int
    replaced: int


def _state(folder: Folder) -> tuple[int, dict]:
    number, text = folder.newest("_merged")
    return number, json.loads(text) if text else {"replaced": [], "added": []}


def current_files(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Paths and sizes of the files that make up the table, or None if none were ever merged."""
    folder = Folder(spark, path)
    number, state = _state(folder)
    if not number:
        return None
    gone = set(state["replaced"])
    kept = {f"{path}/{name}": size for name, size in _parts(folder.sizes()).items() if name not in gone}
    return kept | {f"{path}/{name}": size for name, size in state["added"]}


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files still in the folder that later reads no longer need."""
    folder = Folder(spark, path)
    there = folder.sizes()
    return [f"{path}/{name}" for name in _state(folder)[1]["replaced"] if name in there]


def merge_small_files(spark: SparkSession, path: str, ddl: str, target_bytes: int = 256 << 20) -> Merged:
    """Merge files below half of ``target_bytes`` into files of about that size.

    Every row stays as it is, repeated ones too. Rows that are appended meanwhile
    are kept. Readers see the old files until the record of the merge appears, which is a single
    step, and the new ones from then on; if the job stops before, nothing has
    changed. If another merge gets ahead, this one gives up.
    """
    finish_appends(spark, path)
    folder = Folder(spark, path)
    number, state = _state(folder)
    gone, added = set(state["replaced"]), dict(state["added"])
    plain = {name: size for name, size in _parts(folder.sizes()).items() if name not in gone}
    files = plain | added
    small = {name: size for name, size in files.items() if 2 * size < target_bytes}
    wanted = max(1, -(-sum(small.values()) // target_bytes))
    if len(small) <= wanted:
        return Merged(len(files), len(files), 0)
    into = f"_merged/{number + 1:09d}-{uuid.uuid4().hex[:12]}"
    spark.read.schema(ddl).parquet(*[f"{path}/{x}" for x in small]).coalesce(wanted).write.parquet(f"{path}/{into}")
    new = {f"{into}/{name}": size for name, size in _parts(folder.sizes(into)).items()}
    there = folder.sizes()
    state = {"replaced": sorted([x for x in gone if x in there] + [x for x in small if x in plain]),
             "added": sorted(({k: v for k, v in added.items() if k not in small} | new).items())}
    if not folder.add("_merged", number + 1, json.dumps(state)):
        folder.store.delete(folder.place(into), True)
        return Merged(len(files), len(files), 0)
    return Merged(len(files), len(files) - len(small) + len(new), len(small))


def read_files(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a Parquet table, from its merged files where there are some."""
    reader = spark.read.schema(ddl) if ddl else spark.read
    # Remote sessions have no file systems of their own; they read the folder as it is.
    files = current_files(spark, path) if getattr(spark, "_jsc", None) else None
    return reader.parquet(path) if files is None else reader.parquet(*files)
