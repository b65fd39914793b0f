"""Utilities for directories and small JSON records on any Hadoop-compatible file system."""

import json
import re
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Record = dict[str, Any]

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def escape_glob_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape glob characters so it matches only that file."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from a file URI listed by Spark, decompressing by file extension."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the same table or run first."""


class Journal:
    """Append-only log of immutable JSON records, numbered from 1 and committed atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        if self._last_seen == 0:
            stems = (
                name.removesuffix(".json")
                for name in list_names(self._spark, self._folder)
            )
            self._last_seen = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while self._exists(self._last_seen + 1):
            self._last_seen += 1
        return self._last_seen

    def read(self, seq_num: int) -> Record:
        """Read the record with the given sequence number."""
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._path(seq_num))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def last(self) -> Record | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        seq_num = self.last_number()
        return self.read(seq_num) if seq_num else None

    def add(self, record: Record, seq_num: int | None = None) -> None:
        """Append a record. Pass ``seq_num`` to detect conflicts if it depends on the previous one."""
        seq_num = seq_num or self.last_number() + 1
        file_system, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/.draft-{uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        _, final_path = resolve_hadoop_path(self._spark, self._path(seq_num))
        if self._exists(seq_num) or not file_system.rename(temp_path, final_path):
            raise ConcurrentWriteError(
                f"{self._path(seq_num)} was written by another job"
            )

    def _exists(self, seq_num: int) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._path(seq_num))
        return file_system.exists(hadoop_path)

    def _path(self, seq_num: int) -> str:
        return f"{self._folder}/{seq_num:08d}.json"
