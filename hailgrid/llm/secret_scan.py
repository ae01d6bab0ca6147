"""Secret detection using three regexes and a character-level Markov model that flags random-looking strings.

No Python runs on the executors. The model is a literal lookup table in the query plan.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from hailgrid.llm.arrays import drop_last, int_array_literal, let, running_totals
from hailgrid.llm.documents import bounded_sample, text_or_empty, with_struct_fields

# Tie-break order for spans with the same start offset. The last kind is detected by the model.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
LONG_HEX = "[0-9a-f]{32,}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_CLASS_OF = {
    character: char_class
    for char_class in _CHARACTER_CLASSES
    for character in char_class
}
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII = 128
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of ASCII character bigrams, in thousandths of a nat, at index ``128 * previous + next``."""

    ratios: tuple[int, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of a token's character bigrams. Above 0 means more likely random."""
        table = int_array_literal(self.ratios)
        total = aggregate(
            _transitions(token),
            lit(0).cast("long"),
            lambda acc, bigram: acc + table[bigram],
        )
        return total / (greatest(length(token) - 1, lit(1)) * float(_UNITS_PER_NAT))


def find_secrets(
    docs: DataFrame, model: SecretModel, min_chars: int = 20, threshold: float = 0.5
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans with zero-based, end-exclusive code point offsets.

    The kinds are ``assign`` (a password, token or key assigned a value of at least eight characters), ``access`` (a
    cloud access key), ``hex`` (at least 32 hex digits) and ``random`` (a run of at least ``min_chars`` letters, digits
    and ``+/_-`` that scores above ``threshold``). Spans of the same kind never overlap; spans of different kinds may.
    They are sorted by start, then kind. A null or empty text has no spans.
    """

    def is_long_value(match: Column) -> Column:
        return length(regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS

    text = text_or_empty()
    spans = concat(
        _match_spans(text, "assign", ASSIGNMENT, is_long_value),
        _match_spans(text, "access", ACCESS_KEY),
        _match_spans(text, "hex", LONG_HEX),
        _match_spans(
            text,
            "random",
            _token_pattern(min_chars),
            lambda token: model.score(token) > threshold,
        ),
    )
    secrets = transform(
        sort_array(spans),
        lambda span: struct(*_struct_fields(span, "kind", "start", "end")),
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit first-order Markov chains for random and non-random tokens from rows of ``token`` and ``is_random``.

    Rows containing a null and characters that are invalid in a token are ignored. With no samples, every score is 0.
    """
    matches = regexp_extract_all("token", lit(_token_pattern(2)), 0)
    tokens = samples.filter(col("is_random").isNotNull()).select(
        "is_random", explode(matches).alias("token")
    )
    bigrams = tokens.select(
        "is_random", explode(_transitions(col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][chr(bigram // _ASCII), chr(bigram % _ASCII)] = count
    random_probs = _transition_probabilities(counts[True])
    non_random_probs = _transition_probabilities(counts[False])
    ratios = [0] * _ASCII**2
    for prev_char, next_char in random_probs:
        ratio = math.log(
            random_probs[prev_char, next_char] / non_random_probs[prev_char, next_char]
        )
        ratios[_ASCII * ord(prev_char) + ord(next_char)] = round(_UNITS_PER_NAT * ratio)
    return SecretModel(tuple(ratios))


def build_training_tokens(docs: DataFrame, sample_documents: int = 400) -> DataFrame:
    """Generate training rows for ``fit_secret_model`` from at most ``sample_documents`` documents of a corpus.

    Each non-overlapping word trigram is formatted as an identifier in a common naming style (the negative example).
    Its digest, in a common key encoding, is the corresponding random string (the positive example).
    """
    words = regexp_extract_all(
        lower("text"), lit("(?<![a-z0-9])[a-z]{2,20}(?![a-z0-9])"), 0
    )

    def build_trigrams(doc_words: Column) -> Column:
        return transform(
            drop_last(doc_words, 2), lambda _, pos: F.slice(doc_words, pos + 1, 3)
        )

    trigrams = (
        bounded_sample(docs.select("doc_id", "text"), sample_documents)
        .select(posexplode(let(words, build_trigrams)).alias("place", "words"))
        .filter(col("place") % 3 == 0)
    )
    seed = F.abs(F.hash("words").cast("long"))

    def build_example(variants: list[Column], is_random: bool) -> Column:
        token = get(array(*variants), (seed % len(variants)).cast("int"))
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    negative = build_example(_synthetic_identifiers(col("words"), seed), False)
    positive = build_example(_synthetic_secrets(col("words")), True)
    return trigrams.select(inline(array(negative, positive)))


def _synthetic_identifiers(words: Column, seed: Column) -> list[Column]:
    capitalised = transform(words, lambda word: initcap(word))
    return [
        *(
            array_join(words, separator)
            for separator in ("", "_", "-", "/", "__", "--")
        ),
        array_join(capitalised, ""),
        concat(words[0], capitalised[1], capitalised[2], (seed % 100).cast("string")),
        upper(array_join(words, "_")),
        array_join(capitalised, "-"),
        concat_ws(
            "-",
            words[0],
            (seed % 10_000).cast("string"),
            (seed % 997).cast("string"),
            words[1],
        ),
    ]


def _synthetic_secrets(words: Column) -> list[Column]:
    digest = sha2(array_join(words, " "), 256)
    base64 = F.base64(unhex(digest))
    alnum = regexp_replace(base64, "[+/=]", "")
    variants = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
    ]
    return [substring(variant, 1, 32) for variant in variants]


def _transition_probabilities(
    counts: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Estimate the probability of each character given the previous one.

    Half of the weight comes from character class transitions, so that words in languages missing from the training
    samples still score as non-random.
    """
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_pair_counts[_CLASS_OF[prev_char], _CLASS_OF[next_char]] += count
        class_totals[_CLASS_OF[prev_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        source = _CLASS_OF[prev_char]
        target = _CLASS_OF[next_char]
        class_prob = (
            (class_pair_counts[source, target] + 1)
            / (class_totals[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        char_prob = (counts[prev_char, next_char] + class_prob) / (
            char_totals[prev_char] + 1
        )
        # Uniform smoothing prevents a single unseen bigram from dominating a token's score.
        return 0.495 * (class_prob + char_prob) + 0.01 / len(_CLASS_OF)

    return {
        bigram: estimate_probability(*bigram) for bigram in product(_CLASS_OF, repeat=2)
    }


def _token_pattern(min_chars: int) -> str:
    return f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_chars},}}+"


def _transitions(token: Column) -> Column:
    """Encode each character bigram of an ASCII token as ``128 * previous + next``."""
    ascii_codes = transform(split(token, ""), lambda character: F.ascii(character))
    return let(
        ascii_codes,
        lambda codes: transform(
            drop_last(codes, 1), lambda code, pos: _ASCII * code + codes[pos + 1]
        ),
    )


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches of a pattern that satisfy ``predicate``.

    Spark has no function that returns the offsets of all matches, so they are computed as a running total of the match
    lengths and the gaps between them. Gaps are only computed for texts with an accepted match.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        order = lit(KINDS.index(kind))
        return struct(
            start.alias("start"),
            order.alias("order"),
            end.alias("end"),
            lit(kind).alias("kind"),
        )

    def locate_matches(matches: Column, accepted_indices: Column) -> Column:
        gaps = drop_last(split(text, pattern), 1)
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        end_offsets = when(size(accepted_indices) > 0, running_totals(strides))
        return let(
            end_offsets,
            lambda ends: transform(
                accepted_indices, lambda i: build_span(matches[i], ends[i])
            ),
        )

    def extract_spans(matches: Column) -> Column:
        indices = transform(
            matches, lambda match, i: when(predicate(match), i) if predicate else i
        )
        return let(
            array_compact(indices),
            lambda accepted_indices: locate_matches(matches, accepted_indices),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), extract_spans)


def _struct_fields(value: Column, *names: str) -> list[Column]:
    return [value[name].alias(name) for name in names]
