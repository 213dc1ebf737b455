"""Persistence for dataclass stages through the standard ``pyspark.ml`` ``save`` and ``load`` API.

A stage and its nested stages are serialized to one human-readable JSON document in ``metadata``. Any
DataFrames and MLlib models it holds are stored alongside it, under ``parts``.
"""

import dataclasses
import pkgutil

from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from holdfast.runtime import map_concurrently
from holdfast.sources import files


class Saved(MLWritable, MLReadable):
    """Mixin that persists a dataclass by serializing its fields."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    def store(self, path: str) -> None:
        """Save to ``path``, overwriting any previously saved stage."""
        self.write().overwrite().save(path)


class _Writer(MLWriter):
    def __init__(self, stage: Saved):
        super().__init__()
        self.stage = stage

    def save(self, path: str) -> None:
        if not self.shouldOverwrite and files.list_matching_paths(
            self.sparkSession, path
        ):
            raise FileExistsError(
                f"{path} already exists; use write().overwrite() to replace it."
            )
        self.saveImpl(path)

    def saveImpl(self, path: str) -> None:
        parts: list[DataFrame | MLWritable] = []
        metadata = _encode(self.stage, parts)
        part_names = [
            f"{'table' if isinstance(part, DataFrame) else 'model'}-{i}"
            for i, part in enumerate(parts)
        ]

        def write_part(index: int) -> None:
            part = parts[index]
            part_path = f"{path}/parts/{part_names[index]}"
            if isinstance(part, DataFrame):
                files.write_parquet(part, part_path)
            else:
                part.write().overwrite().save(part_path)

        map_concurrently(self.sparkSession, write_part, range(len(parts)))
        files.write_document(
            self.sparkSession, {**metadata, "parts": part_names}, f"{path}/metadata"
        )


class _Reader(MLReader):
    def __init__(self, expected: type):
        super().__init__()
        self.expected = expected

    def load(self, path: str) -> Saved:
        spark = self.sparkSession
        metadata = files.read_document(spark, f"{path}/metadata")

        def read_part(name: str) -> DataFrame | MLWritable:
            if name.startswith("table"):
                return spark.read.parquet(f"{path}/parts/{name}")
            return DefaultParamsReader.loadParamsInstance(f"{path}/parts/{name}", spark)

        stage = _decode(metadata, map_concurrently(spark, read_part, metadata["parts"]))
        if not isinstance(stage, self.expected):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self.expected.__name__}."
            )
        return stage


def _encode(value: object, parts: list) -> object:
    """Convert a value to a JSON-serializable form, appending its DataFrames and MLlib models to ``parts``."""
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: _encode(getattr(value, field.name), parts)
            for field in dataclasses.fields(value)
        }
        return {
            "class": f"{type(value).__module__}.{type(value).__name__}",
            "fields": fields,
        }
    if isinstance(value, DataFrame | MLWritable):
        parts.append(value)
        return {"part": len(parts) - 1}
    if isinstance(value, dict):
        return {"items": {key: _encode(item, parts) for key, item in value.items()}}
    if isinstance(value, list | tuple):
        return [_encode(item, parts) for item in value]
    return value


def _decode(value: object, parts: list) -> object:
    match value:
        case {"class": class_name, "fields": fields}:
            cls = pkgutil.resolve_name(":".join(class_name.rsplit(".", 1)))
            if not dataclasses.is_dataclass(cls):
                raise TypeError(f"{class_name} is not a stage or a part of one.")
            return cls(
                **{name: _decode(field, parts) for name, field in fields.items()}
            )
        case {"part": index}:
            return parts[index]
        case {"items": items}:
            return {key: _decode(item, parts) for key, item in items.items()}
        case list():
            return [_decode(item, parts) for item in value]
    return value
