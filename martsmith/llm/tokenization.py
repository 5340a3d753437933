"""SentencePiece encoding and decoding of a corpus. The model is broadcast, so no shuffle is needed."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from martsmith.errors import MartsmithError
from martsmith.llm.piece_model import PieceKind, PieceModel
from martsmith.llm.piece_transducer import SPACE_SYMBOL, PieceTransducer
from martsmith.llm.runtime import make_arrow_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model on the driver. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MartsmithError(
            "give the path of a SentencePiece model, or set TOKENIZER_DIR"
        )
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return PieceModel.parse(file.read())


def encode(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` and add ``ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode back to the text).

    Token IDs match the SentencePiece library's output, without BOS or EOS tokens. An empty text has no tokens, and a
    null text yields null in all three columns. The round trip fails if normalization changes the text or if it
    contains the whitespace marker U+2581. Each row is encoded independently and in full.
    """
    encoded = _apply_codec(
        docs_df.sparkSession,
        model,
        "encode",
        col("text"),
        "struct<ids: array<int>, round_trip: boolean>",
    )
    ids = col("ids.ids")
    round_trip = col("ids.round_trip")
    output_columns = {
        "ids": ids,
        "n_tokens": array_size(ids).cast("bigint"),
        "round_trip": round_trip,
    }
    return docs_df.withColumn("ids", encoded).withColumns(output_columns)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. A null array yields a null text.

    Control tokens decode to the empty string. Null and out-of-vocabulary IDs are treated as the unknown token, and
    each invalid UTF-8 byte is replaced with U+FFFD.
    """
    return df.withColumn(
        "text", _apply_codec(df.sparkSession, model, "decode", col("ids"), "string")
    )


def _apply_codec(
    spark: SparkSession,
    model: PieceModel,
    method_name: str,
    column: Column,
    return_type: str,
) -> Column:
    codec = spark.sparkContext.broadcast(_LazyCodec(model))
    return make_arrow_udf(
        spark, lambda batch: getattr(codec.value, method_name)(batch), return_type
    )(column)


class _LazyCodec:
    """A codec that compiles the model on first use and caches it for later tasks on the same worker."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.Array) -> pa.Array:
        input_texts = texts.fill_null("").to_pylist()
        encoded = self._transducer.encode(input_texts)
        round_trip = pa.array(
            [
                self._spell(ids.values.to_numpy()) == text
                for ids, text in zip(encoded, input_texts)
            ]
        )
        return pa.StructArray.from_arrays(
            [encoded, round_trip], ["ids", "round_trip"], mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        def replace_invalid_ids(ids: pa.Array) -> np.ndarray:
            token_ids = ids.fill_null(-1).to_numpy()
            return np.where(
                (token_ids >= 0) & (token_ids < len(self._model.pieces)),
                token_ids,
                self._model.unknown_id,
            )

        return pa.array(
            (
                self._spell(replace_invalid_ids(ids.values)) if ids.is_valid else None
                for ids in id_lists
            ),
            pa.string(),
        )

    @cached_property
    def _transducer(self) -> PieceTransducer:
        return PieceTransducer(self._model)

    @cached_property
    def _surfaces(self) -> np.ndarray:
        """Lookup table from token ID to decoded bytes."""

        def decode_piece(text: str, kind: PieceKind) -> bytes:
            if kind == PieceKind.BYTE:
                return bytes([int(text[1:-1], 16)])
            special_surfaces = {
                PieceKind.CONTROL: "",
                PieceKind.UNKNOWN: self._model.unknown_surface,
            }
            return special_surfaces.get(kind, text.replace(SPACE_SYMBOL, " ")).encode()

        return np.array(
            [decode_piece(piece.text, piece.kind) for piece in self._model.pieces],
            object,
        )

    def _spell(self, ids: np.ndarray) -> str:
        model = self._model
        parts = self._surfaces[ids].tolist()
        if model.add_dummy_prefix or model.remove_extra_spaces:
            for index, piece_id in enumerate(ids):
                has_leading_space = model.pieces[piece_id].text.startswith(SPACE_SYMBOL)
                parts[index] = parts[index][has_leading_space:]
                if parts[index] or (
                    has_leading_space and not model.remove_extra_spaces
                ):
                    break
        text_bytes = b"".join(parts)
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _UNDECODABLE_BYTE.sub(
                "�", text_bytes.decode(errors="surrogateescape")
            )
