"""PII detection and redaction, first by known formats and then by context patterns bootstrapped from the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.batches import slice_bounds, temp_column_name, sanitize_text
from tellerhouse.llm.bootstrap import BootstrapConfig, hash_suffix_patterns
from tellerhouse.llm.identifiers import (
    BASE_KINDS,
    KEY_KIND,
    find_base_spans,
    find_candidate_spans,
    looks_random,
)
from tellerhouse.operators.joins import NumberSet, lookup_join
from tellerhouse.storage.scratch import materialize

# Number of characters before a mention from which its context patterns are extracted.
CONTEXT_CHARACTERS = 120

_MENTION_SCHEMA = "doc bigint, variant bigint, start int, end int, kind string, seed string, value string, patterns array<bigint>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind`` and ``is_base`` of each identifier in the full ``text``.

    Base spans are emails, IP addresses, card numbers and phone numbers in standard formats. Bootstrapping is
    seeded with base spans, access keys, random-looking tokens and the ``value`` and ``kind`` rows of ``seeds``.
    Every mention of a value matched by a high-confidence pattern also becomes a span, as do keys in a published
    format and the caller's seeds. Spans are sorted by start and then kind, and only base spans can overlap.

    A null or empty text has no spans, and long texts are scanned without truncation. Rows with a null or
    duplicate id get the spans of their own text. Duplicate mentions add no weight to a pattern. Other
    columns are preserved unless overwritten, and empty input returns no rows.
    """
    return _with_spans(docs, "spans", seeds, config)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first. A null text stays null, and all
    other columns are unchanged.
    """
    spans_col = temp_column_name("spans")

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        redacted = map(
            _redact_text,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    text_to_redact = F.when(F.size(spans_col) > 0, sanitize_text("text"))
    redacted_text = F.coalesce(
        F.arrow_udf(redact_batch, "string")(text_to_redact, spans_col), "text"
    )
    return (
        _with_spans(docs, spans_col, seeds, config)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def _with_spans(
    docs: DataFrame, output_col: str, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    join_keys = {
        temp_column_name("doc"): F.xxhash64("doc_id"),
        temp_column_name("variant"): F.xxhash64("text"),
    }
    texts = docs.select(*join_keys.values(), sanitize_text("text")).toDF(
        "doc", "variant", "text"
    )
    extracted = (
        texts.mapInArrow(_extract_mentions, _MENTION_SCHEMA)
        .withColumn("instance", F.xxhash64("value"))
        .drop("value")
    )
    mentions = materialize(extracted, "mentions")

    corpus_seeds = mentions.filter("seed IS NOT NULL").selectExpr(
        "instance", "seed AS kind"
    )
    user_seeds = corpus_seeds.limit(0) if seeds is None else _hash_seed_instances(seeds)
    discovered = (
        config.discover(mentions, corpus_seeds.union(user_seeds), texts)
        .select("instance", "kind")
        .union(user_seeds)
    )
    learned_kinds = discovered.groupBy("instance").agg(F.max("kind").alias("learned"))

    kind_order_expr = f"array_position(array{BASE_KINDS}, coalesce(kind, ''))"
    span_expr = f"struct(start, {kind_order_expr} AS place, end, coalesce(kind, learned) AS kind)"
    agg_expr = f"transform(sort_array(collect_set({span_expr})), s -> struct(s.start, s.end, s.kind, s.place > 0 AS is_base))"
    pii_mentions = lookup_join(mentions, learned_kinds, "instance", "left").filter(
        "coalesce(kind, learned) IS NOT NULL"
    )
    doc_spans = materialize(
        pii_mentions.groupBy("doc", "variant")
        .agg(F.expr(agg_expr))
        .toDF(*join_keys, output_col),
        "spans",
    )
    # Most texts have no spans, so let them bypass the join to avoid shuffling them.
    pii_doc_hashes = NumberSet(doc_spans.select(doc_spans[0]))
    doc_hash = F.xxhash64("doc_id")
    df = docs.drop(output_col)
    joined = lookup_join(
        pii_doc_hashes.inside(df, doc_hash).withColumns(join_keys),
        doc_spans,
        list(join_keys),
        "left",
    ).drop(*join_keys)
    joined = joined.union(
        pii_doc_hashes.outside(df, doc_hash).withColumn(output_col, F.lit(None))
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def _hash_seed_instances(seeds: DataFrame) -> DataFrame:
    return (
        seeds.select("value", "kind")
        .dropna()
        .selectExpr("xxhash64(value) AS instance", "kind")
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per base or candidate span. Most texts contain no digit or @ and are skipped early."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"]):
            filtered = batch[row_slice].filter(
                pc.match_substring_regex(batch["text"][row_slice], "[0-9@]")
            )
            mentions = [
                (i, *mention)
                for i, text in enumerate(filtered["text"].to_pylist())
                for mention in _scan_text(text)
            ]
            if mentions:
                row_indices, starts, ends, kinds, seed_kinds, values, contexts = map(
                    list, zip(*mentions)
                )
                columns = {
                    name: filtered[name].take(row_indices)
                    for name in ("doc", "variant")
                }
                columns |= {
                    "start": pa.array(starts, pa.int32()),
                    "end": pa.array(ends, pa.int32()),
                }
                columns |= {
                    "kind": pa.array(kinds, pa.string()),
                    "seed": pa.array(seed_kinds, pa.string()),
                    "value": values,
                }
                yield pa.record_batch(
                    columns | {"patterns": hash_suffix_patterns(pa.array(contexts))}
                )


def _scan_text(
    text: str,
) -> Iterator[tuple[int, int, str | None, str | None, str, str]]:
    base_spans = find_base_spans(text)
    for start, end, kind in (*base_spans, *find_candidate_spans(text, base_spans)):
        value = text[start:end]
        seed_kind = kind or (KEY_KIND if looks_random(value) else None)
        yield start, end, kind, seed_kind, value, text[
            max(start - CONTEXT_CHARACTERS, 0) : start
        ]


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
