"""Test quality rules against reference counts, synthetic low-quality text and labelled data."""

import random
import re
from collections import Counter

from larder.llm.documents import read_table
from larder.llm.quality import QualityRule, assess_quality, drop_low_quality
from larder.llm.queries import quality_rules
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text, results, words
from tests.support import assert_same_rows, get_final_plan, collect_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b# ", "a\n", "\n", "<é🙂>\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "x " * 8),
        (301, "x " * 9),
        (302, f"{generate_text(1, 20_000)}\n" * 2),
    ]
    assessed_df = assess_quality(make_corpus(spark, rows, ["quality"]))
    actual = results(
        assessed_df, "doc_id", *(f"quality.counts.{name}" for name in COUNT_COLUMNS)
    )
    assert_same_rows(
        actual, [(doc_id, *_expected_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    def generate_lines(template, n_words=8):
        return "\n".join(
            template.format(generate_text(seed, n_words)) for seed in range(20)
        )

    failing_texts = {
        "too_short": generate_text(1, 19),
        "repeats_itself": f"{generate_text(1, 40)} {generate_text(1, 40)}",
        "odd_word_length": re.sub(r"(\w{6})", r"\1\1\1", generate_text(1, 60)),
        "many_symbols": generate_text(1, 60) + "#" * 7,
        "few_stop_words": " ".join(
            word for word in words(generate_text(1, 60)) if len(word) == 6
        ),
        "stutters": re.sub(r"(\w+)", r"\1 \1", generate_text(1, 60)),
        "duplicate_lines": "\n".join(
            [
                generate_text(1, 900),
                *random.Random(1).choices(
                    [generate_text(n, 4) for n in range(2, 8)], k=20
                ),
            ]
        ),
        "short_lines": generate_lines("{}", 3),
        "bullet_lines": generate_lines("- {}"),
        "cut_off_lines": generate_lines("{}..."),
    }
    rows = [
        *enumerate(failing_texts.values()),
        (20, generate_lines("{}.")),
        (21, generate_text(1, 20)),
    ]
    rows += [(22, failing_texts["few_stop_words"], "fi")]
    actual = dict(
        collect_rows(
            assess_quality(make_corpus(spark, rows)), "doc_id", "quality.failed_rules"
        )
    )
    assert actual == {
        **{n: [name] for n, name in enumerate(failing_texts)},
        20: [],
        21: [],
        22: [],
    }


def test_counts_bullet_lines_regardless_of_indentation(spark):
    indents = ["", " " * 7, " " * 8, "\t" * 9, " " * 500]
    rows = [
        (n, "\n".join(f"{indent}- {generate_text(seed, 12)}" for seed in range(10)))
        for n, indent in enumerate(indents)
    ]
    docs = make_corpus(spark, rows)
    actual = collect_rows(
        assess_quality(docs), "quality.counts.n_bullet_lines", "quality.failed_rules"
    )
    assert actual == [(10, ["bullet_lines"])] * len(indents)
    assert drop_low_quality(docs).isEmpty()


def test_custom_rules_filter_without_shuffle_or_python_udfs(spark, tmp_path):
    make_corpus(spark, EDGE_CASE_ROWS, ["quality"]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    filtered_df = drop_low_quality(
        docs, [QualityRule("length", "n_words", least=60, most=69)]
    )
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        results(filtered_df, "doc_id"), [(9006,), (9006,), (None,), (None,)]
    )
    assert not re.search("Exchange|Python", get_final_plan(filtered_df))
    assert drop_low_quality(make_corpus(spark, [])).isEmpty()


def test_filter_decisions_agree_with_sample_labels(spark, extracts):
    labels_df = read_table(spark, extracts["sample"], "labels")
    labelled_rows = (
        quality_rules(spark, extracts["sample"]).join(labels_df, "doc_id").collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labelled_rows) > 0.95 * len(
        labelled_rows
    )
    for row in labelled_rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
