"""Encode documents to token ids and decode them back, map-side and without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import (
    from_bytes,
    concat_ranges,
    to_lists,
    to_offsets,
    to_structs,
)
from coinstrata.llm.bpe import BytePairModel
from coinstrata.llm.corpus import read_documents
from coinstrata.llm.pretokens import PreTokenizer, read_tokenizer
from coinstrata.llm.tasks import map_texts, share


def _encode(texts: pa.Array, pre_tokenizer: PreTokenizer, model: BytePairModel):
    """Return flat token ids and per-text offsets. Each distinct pre-token is encoded once."""
    pre_tokens, indices, text_offsets = pre_tokenizer.split(texts)
    ids, offsets = model.encode(pre_tokens)
    lengths = np.diff(offsets)[indices]
    return (
        ids[concat_ranges(offsets[indices], lengths)],
        to_offsets(lengths)[text_offsets],
    )


class TokenizerCodec:
    """Column functions for a byte-level BPE tokenizer file, matching the ``tokenizers`` library.

    No truncation, padding or special tokens are applied, but special-token strings already in a
    text are encoded as their tokens. A null text produces no tokens.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        tokenizer = read_tokenizer(tokenizer_path)
        self._shared = share(spark, (PreTokenizer(tokenizer), BytePairModel(tokenizer)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        broadcast = self._shared
        return map_texts(
            text,
            lambda texts: to_lists(*_encode(texts, *broadcast.value)),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, skipping null and unknown ids. A null array gives an empty string."""
        broadcast = self._shared

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            _, model = broadcast.value
            for batch in batches:
                offsets = to_offsets(batch.value_lengths().fill_null(0).to_numpy())
                yield model.decode(batch.flatten().fill_null(-1).to_numpy(), offsets)

        return F.arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct.

        ``packed_ids`` holds the ids as little-endian 32-bit integers, the training shard format,
        and ``decoded`` holds the decoded text.
        """
        broadcast = self._shared

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            pre_tokenizer, model = broadcast.value
            ids, offsets = _encode(texts, pre_tokenizer, model)
            packed = from_bytes(ids.astype("<u4"), 4 * offsets, pa.binary())
            return to_structs(packed_ids=packed, decoded=model.decode(ids, offsets))

        return map_texts(
            text, round_trip_batch, "struct<packed_ids binary, decoded string>"
        )


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names."""
    codec = TokenizerCodec(documents.sparkSession, tokenizer_path)
    encoded = documents.withColumn("token_ids", codec.encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def round_trip_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``packed_ids``, ``n_tokens``, and SHA-256 digests of the ids (``ids_sha256``) and the
    decoded text (``decoded_sha256``), replacing any existing columns with those names.
    """
    round_trip = TokenizerCodec(documents.sparkSession, tokenizer_path).round_trip(
        "text"
    )
    ids = F.col("packed_ids.packed_ids")
    decoded = F.col("packed_ids.decoded")
    return documents.withColumn("packed_ids", round_trip).withColumns(
        {
            "packed_ids": ids,
            "n_tokens": (F.octet_length(ids) / 4).cast("bigint"),
            "ids_sha256": F.sha2(ids, 256),
            "decoded_sha256": F.sha2(decoded, 256),
        }
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs."""
    encoded = round_trip_documents(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
