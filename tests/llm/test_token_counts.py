"""Tests for per-section token counts, compared with a reference built from tokenizer offsets."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartloom.llm.token_counts import (
    CROSSING_RULES,
    count_section_tokens,
    concat_fields_with_sections,
    split_prose_sections,
)
from cartloom.llm.tokenizer import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_random_text
from tests.support import assert_rows

LENGTHS = [2, 0, 1, 1, 5, 3, 11]


def compute_expected_token_counts(tokenizer, doc_id, text, rule):
    bounds = [min(offset, len(text)) for offset in accumulate(LENGTHS, initial=0)]
    sections = list(pairwise(bounds + [len(text)] * (bounds[-1] < len(text))))
    spans = tokenizer.encode(text).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans:
        overlaps = {i: min(end, b) - max(start, a) for i, (a, b) in enumerate(sections)}
        candidates = [i for i, overlap in overlaps.items() if overlap > 0]
        section_idx = {"first": candidates[0], "last": candidates[-1]}.get(
            rule, max(candidates, key=overlaps.get)
        )
        token_counts[section_idx] += 1
        crossing_counts[section_idx] += len(candidates) > 1
    return [
        (
            doc_id,
            i,
            "part" if i < len(LENGTHS) else None,
            a,
            b,
            token_counts[i],
            crossing_counts[i],
            len(spans),
        )
        for i, (a, b) in enumerate(sections)
    ]


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_assigns_tokens_to_sections_by_crossing_rule(spark, rule):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer().definition)
    texts = [make_random_text(rng, n) for n in range(1, 25)] + [
        "the international meeting",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    sections = F.array(
        *(
            F.struct(F.lit("part").alias("name"), F.lit(n).alias("length"))
            for n in LENGTHS
        )
    )
    expected = [
        row
        for i, text in rows
        for row in compute_expected_token_counts(tokenizer, i, text or "", rule)
    ]
    assert sum(row[6] for row in expected) > 20
    assert_rows(count_section_tokens(corpus(spark, rows), sections, rule), expected)


def test_token_with_leading_space_in_lead_section_counts_toward_paragraph(spark):
    docs = corpus(spark, [(1, "Hi. Two words\n\n\nyou"), (2, None)])
    assert_rows(
        count_section_tokens(docs, split_prose_sections()),
        [
            (1, 0, "lead", 0, 4, 2, 0, 7),
            (1, 1, "paragraph", 4, 16, 4, 1, 7),
            (1, 2, "paragraph", 16, 19, 1, 0, 7),
            (2, 0, "lead", 0, 0, 0, 0, 0),
        ],
    )


def test_fields_are_tokenized_after_concatenation(spark):
    fields = spark.sql(
        "SELECT 1 AS doc_id, 'inter' AS head, NULL AS gap, 'national' AS tail"
    )
    text, sections = concat_fields_with_sections(["head", "gap", "tail"], separator="")
    counts = count_section_tokens(fields.withColumn("text", text), sections)
    assert_rows(
        counts.select("name", "n_tokens"), [("head", 0), ("gap", 0), ("tail", 1)]
    )


def test_null_sections_unknown_rules_and_empty_tables(spark):
    null_sections = F.lit(None).cast("array<struct<name: string, length: int>>")
    docs = corpus(spark, [(1, "a b"), (2, "")])
    assert_rows(
        count_section_tokens(docs, null_sections),
        [(1, 0, None, 0, 3, 2, 0, 2), (2, 0, None, 0, 0, 0, 0, 0)],
    )
    assert (
        count_section_tokens(corpus(spark, []), split_prose_sections()).collect() == []
    )
    with pytest.raises(ValueError, match="Unknown rule"):
        count_section_tokens(docs, null_sections, "middle")
