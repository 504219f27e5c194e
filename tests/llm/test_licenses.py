"""License detection tests. The documents and their license notices are synthetic."""

from pyspark.sql.functions import lit

from reelkin.llm.jobs import document_licenses, read_table
from reelkin.llm.license_texts import TEMPLATES
from reelkin.llm.licenses import min_bands_required, find_licenses, scan_licenses
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import rows


def test_each_template_matches_only_its_own_license(spark):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = [
        f"{generate_text(n, n)} {text.upper()} {generate_text(n, 9)}"
        for n, (_, text) in enumerate(templates)
    ]
    matches = find_licenses(documents(spark, enumerate(texts)))
    matches = rows(matches, "doc_id", "license", "containment", "first_word")
    assert matches == [(n, name, 1.0, n) for n, (name, _) in enumerate(templates)]


def test_edited_passages_match_by_exact_containment_at_any_offset(spark, either_plan):
    template = [f"w{n}" for n in range(42)]

    def shingles(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:]))

    docs, expected = [], []
    for n in range(140):
        words = [
            "other" if i % 9 == 4 and i < n % 45 else word
            for i, word in enumerate(template)
        ]
        docs.append(
            (
                n,
                f"{generate_text(n, n)} {' '.join(words[n % 4 :])} {generate_text(n, 50)}",
            )
        )
        containment = len(shingles(words[n % 4 :]) & shingles(template)) / 40
        expected += [(n, containment)] if containment >= 0.8 else []
    fragments = [" ".join(template[i : i + 12]) for i in range(0, 40, 10)]
    fragmented_doc = (999, f" {generate_text(0, 200)} ".join(fragments))
    matches = find_licenses(
        documents(spark, [*docs, fragmented_doc]), {"Own": [" ".join(template), "w1"]}
    )
    assert 0 < len(expected) < len(docs)
    assert rows(matches, "doc_id", "containment") == expected


def test_scan_returns_one_row_per_doc_id_on_edge_cases(spark):
    notices = [
        (9008, "Released under the MIT License."),
        (
            1,
            f"All rights reserved. {generate_text(1, 60_000)} Licensed under CC BY-NC-SA 4.0",
        ),
        (None, "all rights, reserved"),
        (2, "rights reserved"),
    ]
    results = scan_licenses(documents(spark, make_edge_case_rows() + notices)).collect()
    assert len(results) == len({row[0] for row in make_edge_case_rows() + notices})
    assert {
        row.doc_id: (row.n_licenses, row.licenses) for row in results if row.license
    } == {
        9008: (1, "MIT"),
        1: (2, "CC-BY-NC-SA-4.0,LicenseRef-All-Rights-Reserved"),
        None: (1, "LicenseRef-All-Rights-Reserved"),
    }
    assert scan_licenses(documents(spark, []), {}).collect() == []


def test_band_count_is_minimal_for_target_false_negative_rate(spark):
    (bands,) = spark.range(1).select(min_bands_required(lit(0.15), 2, 1e-4)).first()
    assert (1 - 0.15**2) ** bands <= 1e-4 < (1 - 0.15**2) ** (bands - 1)


def test_detects_license_notices_in_sample(spark, larger_sample_dir):
    docs = read_table(spark, larger_sample_dir, "documents")
    expected = docs.filter("text RLIKE '(?i)license|rights reserved'")
    actual = document_licenses(spark, larger_sample_dir).filter("n_licenses > 0")
    assert rows(actual, "doc_id") == rows(expected, "doc_id") != []
