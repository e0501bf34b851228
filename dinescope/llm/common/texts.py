"""Helpers for processing the `text` column of a DataFrame of documents."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinescope.errors import MissingInputError, SetupError
from dinescope.llm.kernels.encoder import Encoder
from dinescope.llm.kernels.runs import text_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Columns = Sequence[pa.Array | np.ndarray]


def doc_id_bucket(num_buckets: int) -> Column:
    """Return the CRC32 of `doc_id` as a string, modulo `num_buckets`, reproducible in any tool."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace `text` with the columns that `func` computes from each batch of texts.

    `added_schema` is the DDL schema of those columns. The other columns of `df` pass through.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    column_names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(columns, names=column_names)

    return df.mapInArrow(map_batches, schema)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    Python workers cache broadcast values across tasks, so the encoder and its cache are reused.
    """
    if not Path(path).is_file():
        raise MissingInputError(f"tokenizer not found at {path}")
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder
