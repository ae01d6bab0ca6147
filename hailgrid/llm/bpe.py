"""Byte-pair encoding with joins: each distinct word is encoded once, and ids are decoded with a vocabulary lookup table.

A broadcast join preserves row order, so the words or ids of a text are exploded, joined and reassembled within one
task. Only rare words and one compressed row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from hailgrid.functions.expressions import with_columns_no_inline
from hailgrid.llm.batches import split_batches, lengths_to_offsets, release_memory
from hailgrid.llm.documents import (
    DOC_KEY,
    salted_join,
    with_doc_key,
    alias_input_columns,
    text_or_empty,
    restore_input_columns,
)
from hailgrid.llm.pre_tokens import frequent_pre_tokens
from hailgrid.llm.word_tokenizer import TOKEN_ID_DTYPE, PUNCTUATION, id_bytes
from hailgrid.workspace import materialize, scratch_scope, create_small_df

WORD = rf"[^ \t\n\x0B\f\r{PUNCTUATION}]++(?<=\p{{Alpha}})|\S++"

# Placeholder for a rare word's token ids until they are joined in.
_PLACEHOLDER_ID = -1
_RUN = 12


def encode(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``id_bytes`` (the ids as little-endian 32-bit integers) for every row.

    The ids match the output of ``tokenizer`` on the whole text without adding special tokens. A null or empty text has
    no ids. At most ``max_broadcast_words`` short, frequent words use a broadcast join, at about 130 bytes each. All
    other words use a shuffle join.
    """
    doc_words = with_doc_key(
        docs.select("doc_id", "text"),
        words=regexp_extract_all(text_or_empty(), lit(WORD), 0),
    ).drop("text")
    doc_words = with_columns_no_inline(doc_words, {name: col(name) for name in DOC_KEY})
    words = doc_words.select(
        *DOC_KEY, posexplode_outer("words").alias("position", "word")
    ).filter("word IS NOT NULL")
    with scratch_scope() as keep:
        frequent_words = frequent_pre_tokens(docs, max_broadcast_words).select("word")
        frequent_word_ids = keep(
            frequent_words.withColumn("id_bytes", id_bytes("word", tokenizer))
        )
        rare_word_ids = keep(
            _encode_rare_words(
                materialize(words.join(broadcast(frequent_words), "word", "left_anti")),
                tokenizer,
            )
        )

    partially_encoded = _lookup_array_elements(
        doc_words,
        "words",
        frequent_word_ids,
        missing=np.array(_PLACEHOLDER_ID, TOKEN_ID_DTYPE).tobytes(),
        finish=_compress_ids,
    )
    joined = partially_encoded.join(
        rare_word_ids.hint("merge"), DOC_KEY, "left"
    ).select("doc_id", col("words").alias("packed"), "rare_ids")
    id_type = doc_words.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(
        _fill_placeholders, f"doc_id {id_type}, ids array<int>, id_bytes binary"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column with the space-separated tokens for ``ids``, including special tokens.

    This matches the behavior of a tokenizer with no decoder; other tokenizers are rejected. Null and unknown ids are
    skipped, and a null or empty array decodes to an empty string.
    """
    if tokenizer.decoder is not None:
        raise ValueError(
            "Only tokenizers that join their pieces with spaces can be decoded"
        )
    vocab_rows = (
        (token_id, f" {token}".encode())
        for token, token_id in tokenizer.get_vocab().items()
    )
    vocab_df = materialize(
        create_small_df(
            encoded.sparkSession, vocab_rows, "id int, piece binary"
        ).coalesce(1)
    )
    df = alias_input_columns(encoded, tokens=col("ids"))
    df = _lookup_array_elements(
        df, "tokens", vocab_df, missing=b"", finish=lambda text: text[1:]
    )
    return restore_input_columns(encoded, df, decoded=col("tokens").cast("string"))


def _encode_rare_words(words: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode the words and collect their ``id_bytes`` into a ``rare_ids`` array per document, ordered by position."""
    lookup_df = materialize(
        words.groupBy("word")
        .count()
        .withColumn("id_bytes", id_bytes("word", tokenizer))
    )
    encoded_words = materialize(
        salted_join(words, lookup_df, "word", spread=[*DOC_KEY, "position"]).drop(
            "word", "count"
        )
    )
    ordered_ids = sort_array(collect_list(struct("position", "id_bytes")))["id_bytes"]
    return (
        encoded_words.repartition(*DOC_KEY)
        .distinct()
        .groupBy(*DOC_KEY)
        .agg(ordered_ids.alias("rare_ids"))
    )


def _lookup_array_elements(
    df: DataFrame,
    array_col: str,
    lookup_df: DataFrame,
    missing: bytes,
    finish: Callable[[bytes], bytes],
) -> DataFrame:
    """Replace ``array_col`` with the result of applying ``finish`` to its elements' concatenated lookup values.

    ``lookup_df`` maps keys to bytes and is broadcast. Sending a row to Python costs far more than joining it, so each
    exploded row covers a chunk of elements, with one join per element. The other columns are carried on the array's
    last chunk and do not pass through Python.
    """
    last_chunk_index = floor(greatest(array_size(array_col) - 1, lit(0)) / _RUN).cast(
        "int"
    )
    projection = [
        struct(*df.drop(array_col).columns).alias("others"),
        col(array_col).alias("elements"),
        last_chunk_index.alias("last"),
    ]
    chunks = df.select(projection).withColumn("run", explode(sequence(lit(0), "last")))
    value_cols = []
    for offset in range(_RUN):
        position = col("run") * _RUN + offset
        alias = f"table_{offset}"
        broadcast_lookup = broadcast(lookup_df.toDF("key", "bytes")).alias(alias)
        chunks = chunks.join(
            broadcast_lookup, get("elements", position) == col(f"{alias}.key"), "left"
        )
        fallback = when(position < array_size("elements"), lit(missing))
        value_cols.append(coalesce(f"{alias}.bytes", fallback, lit(b"")))
    remaining_chunks = col("last") - col("run")
    chunks = chunks.select(
        "others", remaining_chunks.alias("to_come"), concat(*value_cols).alias("value")
    )
    chunks = with_columns_no_inline(
        chunks, {"others": when(col("to_come") == 0, col("others"))}
    )

    @arrow_udf("binary")
    def concat_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        buffer, prev_remaining = [], 0
        for remaining, values in batches:
            remaining = np.append(prev_remaining, remaining)
            if ((remaining[:-1] > 0) & (np.diff(remaining) != -1)).any():
                raise RuntimeError("A join has changed the order of exploded rows")
            prev_remaining = remaining[-1]
            is_last_chunk = remaining[1:] == 0
            results = []
            *segments, tail = _slice_bytes(
                values, [0, *(is_last_chunk.nonzero()[0] + 1), len(values)]
            )
            for segment in segments:
                results.append(finish(b"".join([*buffer, segment])))
                buffer = []
            buffer.append(tail)
            yield pa.array(results, pa.binary()).take(
                pa.array(is_last_chunk.cumsum() - 1, mask=~is_last_chunk)
            )
        release_memory()

    # The UDF is stateful across rows, so the optimizer must not duplicate the call or push a filter below it.
    reassembled = chunks.select(
        "others",
        concat_chunks.asNondeterministic()("to_come", "value").alias(array_col),
    )
    return reassembled.filter(col(array_col).isNotNull()).select("others.*", array_col)


def _slice_bytes(values: pa.Array, offsets: Sequence[int]) -> list[bytes]:
    """Concatenate the binary values between each pair of consecutive offsets."""
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return pc.binary_join(lists, pa.scalar(b"", values.type)).to_pylist()


def _compress_ids(draft: bytes) -> bytes:
    """Shift the ids so the placeholder is zero, compress them, and prepend a header with the number of bytes per id."""
    ids = np.frombuffer(draft, TOKEN_ID_DTYPE) - _PLACEHOLDER_ID
    byte_width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([byte_width]) + zstandard.compress(
        ids.astype(f"<u{byte_width}").tobytes(), level=1
    )


def _fill_placeholders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "packed"):
        partial_ids_per_doc = [
            np.frombuffer(decompress(packed[1:]), f"<u{packed[0]}")
            for packed in batch["packed"].to_pylist()
        ]
        partial_ids = (
            np.concatenate(partial_ids_per_doc).astype(TOKEN_ID_DTYPE) + _PLACEHOLDER_ID
        )
        rare_ids = batch["rare_ids"].flatten()
        counts = np.ones(len(partial_ids), np.int32)
        counts[partial_ids == _PLACEHOLDER_ID] = (
            pc.binary_length(rare_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        )
        ids = partial_ids.repeat(counts)
        ids[ids == _PLACEHOLDER_ID] = np.frombuffer(
            *_slice_bytes(rare_ids, [0, len(rare_ids)]), TOKEN_ID_DTYPE
        )

        offsets = lengths_to_offsets(counts)[
            lengths_to_offsets([len(token_ids) for token_ids in partial_ids_per_doc])
        ].astype(np.int32)
        serialized_ids = pa.array(
            [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])],
            pa.binary(),
        )
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": id_lists, "id_bytes": serialized_ids}
        )
    release_memory()
