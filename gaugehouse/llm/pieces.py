"""Sampled SentencePiece segmentations for subword regularisation, and their lossless decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    lengths_to_bounds,
    ragged_to_arrow,
    slice_by_bytes,
    arrow_to_ragged,
)
from gaugehouse.llm.lattice import PieceModel
from gaugehouse.llm.tasks import broadcast_model


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``ids``, a sampled segmentation of each row's ``text``, and a ``lossless`` flag.

    The sample depends only on the text, the row's ``key`` and the seed, so it is deterministic
    across runs and partitionings; change the seed for each epoch. An ``alpha`` of 0 samples
    segmentations uniformly, and a large one gives the most probable. ``lossless`` indicates
    whether decoding the ids reproduces the text.

    A null text gives null ids and an empty text an empty array. A null key is treated like any
    other, and duplicate rows get identical ids. No shuffle is required.
    """
    get_model = broadcast_model(docs.sparkSession, PieceModel(model_path, alpha))

    @F.arrow_udf("ids array<int>, lossless boolean")
    def segment(texts: pa.Array, keys: pa.Array) -> pa.Array:
        chunks = []
        for rows in slice_by_bytes(texts):
            ids, bounds = get_model().sample(texts[rows], keys[rows].to_numpy())
            is_lossless = pc.equal(
                get_model().decode(ids, bounds),
                ragged_to_arrow(*arrow_to_ragged(texts[rows])),
            )
            ids = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids, mask=texts[rows].is_null()
            )
            chunks.append(
                pa.StructArray.from_arrays([ids, is_lossless], ["ids", "lossless"])
            )
        return pa.concat_arrays(chunks)

    sampled = segment(F.col("text").cast("string"), F.xxhash64(F.lit(seed), key))
    return docs.withColumns({"ids": sampled["ids"], "lossless": sampled["lossless"]})


def decode_pieces(
    df: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` to text and add it as ``output_col``.

    A null array gives a null text, and null or control ids within an array are skipped. Byte
    pieces that form invalid UTF-8 become U+FFFD. An out-of-vocabulary id raises an error.
    """
    get_model = broadcast_model(df.sparkSession, PieceModel(model_path))

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        packed = ragged_to_arrow(
            id_lists.flatten().to_numpy(),
            lengths_to_bounds(id_lists.value_lengths().fill_null(0)),
        )
        chunks = [
            get_model().decode(*arrow_to_ragged(packed[rows], np.int32))
            for rows in slice_by_bytes(packed)
        ]
        return pc.if_else(id_lists.is_valid(), pa.concat_arrays(chunks), None)

    decoded = decode_ids(F.array_compact(F.col("ids").cast("array<int>")))
    return df.withColumn(output_col, F.make_valid_utf8(decoded.cast("string")))
