"""Tests for language identification: held-out accuracy and each signal's effect. Pages and hosts are synthetic."""

import pytest
from pyspark.sql.functions import lit

from seatmeter.llm import language
from seatmeter.llm.queries import table
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)

GERMAN = "der hund und die katze " * 3
FRENCH = "les chats et nos chien " * 3
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        ("de", GERMAN + EITHER),
        ("FR-ca", FRENCH + EITHER),
        (None, "no label"),
        ("de", None),
        (" ", "blank"),
    ]
    return language.fit_text_model(
        create_local_dataframe(spark, examples, "lang string, text string")
    )


def verdicts(spark, model, rows):
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    pages = create_local_dataframe(
        spark, indexed_rows, "id int, text string, url string, tag string"
    )
    return sorted(
        language.identify_languages(
            pages, model, address="url", declared="tag"
        ).collect()
    )


def test_identifies_language_of_held_out_documents(spark, medium_snapshot):
    docs = table(spark, medium_snapshot, "documents")
    fitted_model = language.fit_text_model(
        docs.filter("doc_id % 2 = 0"), examples_per_language=40
    )
    result = language.identify_languages(
        docs.filter("doc_id % 2 = 1"), fitted_model, address="source"
    )
    accuracy, acceptance_rate = result.selectExpr(
        "avg(int(language = lang))", "avg(int(accepted))"
    ).first()
    assert fitted_model.languages == ("de", "en", "es", "fr", "und")
    assert accuracy >= 0.98
    assert acceptance_rate >= 0.99


def test_declared_language_and_tld_decide_only_ambiguous_text(spark, model):
    rows = [
        (EITHER, "a.example", "de-AT"),
        (EITHER, "b.example", "FR"),
        (EITHER, "https://user@www.example.DE:8080/x.fr", None),
        (EITHER, "//example.fr./", "xx"),
        (GERMAN, "https://other.fr", "fr"),
    ]
    assert [row.language for row in verdicts(spark, model, rows)] == [
        "de",
        "fr",
        "de",
        "fr",
        "de",
    ]


def test_host_prior_takes_precedence_and_unseen_host_falls_back_to_domain(
    spark, model, as_at_scale
):
    known = [(GERMAN, "www.one.example", None)] * 30 + [
        (FRENCH, "fr.one.example", None)
    ] * 12
    known += [(FRENCH, "www.two.example", None)] * 90
    ambiguous = [
        (EITHER, host, None)
        for host in ("fr.one.example", "new.one.example", "www.three.example")
    ]
    assert [row.language for row in verdicts(spark, model, ambiguous + known)[:3]] == [
        "fr",
        "de",
        "fr",
    ]


def test_page_is_excluded_from_its_own_prior(spark, model):
    weak_model = language.TextModel(
        ("de", "fr", "und"), model.log_probabilities[[0, 0, 0]] - [[0], [0.3], [30]]
    )
    (row,) = verdicts(spark, weak_model, [("abc", "only.example", None)])
    assert (row.language, row.confidence) == ("de", pytest.approx(0.574443, abs=1e-5))


def test_rejects_text_without_letters_or_in_unknown_script(spark, model):
    rows = [
        (text, "example.de", "de")
        for text in (None, "", "12 + 34 !", "это совсем другой язык и другое письмо")
    ]
    assert {(row.language, row.accepted) for row in verdicts(spark, model, rows)} == {
        ("und", False)
    }


def test_rejects_mixed_language_text_but_accepts_short_quotations(spark, model):
    texts = [GERMAN * 21 + FRENCH * 20, GERMAN * 36 + FRENCH * 5, GERMAN * 2 + FRENCH]
    predictions = verdicts(spark, model, [(text, None, None) for text in texts])
    assert [(row.language, row.accepted) for row in predictions] == [
        ("de", False),
        ("de", True),
        ("de", True),
    ]
    assert [row.purity for row in predictions] == [6 / 11, 10 / 11, 1]


def test_parse_html_extracts_main_text_and_declared_language(spark):
    pages = [
        (
            '<HTML data-lang="x" LANG=fr-CA><nav>Home</nav><!-- ad -->caf&eacute;',
            "café",
            "fr-CA",
        ),
        ('<script>a="</p>"</script>text', "text", None),
        (
            "<meta content='de' http-equiv='Content-Language'><p>a<br>b<style>never closed",
            "a b",
            "de",
        ),
        ("1 < 2", "1 < 2", None),
        (None, "", None),
    ]
    parsed = language.parse_html(
        create_local_dataframe(spark, [page[:1] for page in pages], "html string")
    )
    assert [(row.text.strip(), row.declared) for row in parsed.collect()] == [
        page[1:] for page in pages
    ]


def test_parse_html_decodes_character_references_of_any_length(spark):
    pages = [
        (f"a&#{digits};b",)
        for digits in ("9" * 5000, "0" * 5000, "0" * 5000 + "233", "128512")
    ]
    parsed = language.parse_html(create_local_dataframe(spark, pages, "html string"))
    assert [row.text for row in parsed.collect()] == [
        "a\ufffdb",
        "a\ufffdb",
        "aéb",
        "a😀b",
    ]


def test_extracts_domain_from_very_long_hostnames(spark, model):
    known = [(GERMAN, "www.one.co.zz", None)] * 20 + [
        (FRENCH, "www.two.co.zz", None)
    ] * 40
    ambiguous = [
        (EITHER, f"{'a' * 200_000}.{'b' * 200_000}.{domain}.co.zz", None)
        for domain in ("one", "two")
    ]
    assert [row.language for row in verdicts(spark, model, ambiguous + known)[:2]] == [
        "de",
        "fr",
    ]


def test_classifies_every_edge_case_row_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).withColumn("Language", lit("mine"))
    result = language.identify_languages(docs, model)
    assert preserves_conflicting_columns(result)
    assert to_multiset(result.select("doc_id")) == to_multiset(
        row[:1] for row in make_edge_case_documents()
    )
    assert {row.language for row in result.collect()} <= set(model.languages)


def test_filtering_keeps_accepted_rows_unchanged(spark, model):
    rows = [(1, GERMAN), (1, GERMAN), (1, "?!"), (None, FRENCH), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = language.filter_by_language(docs, model, address="host")
    assert preserves_conflicting_columns(filtered)
    assert to_multiset(filtered.select("doc_id", "text")) == to_multiset(
        [rows[0], rows[1], rows[3]]
    )
    assert [
        row.text
        for row in language.filter_by_language(docs, model, languages=["fr"]).collect()
    ] == [FRENCH]


def test_model_fit_on_empty_corpus_handles_empty_input_and_accepts_nothing(spark):
    empty_model = language.fit_text_model(
        create_local_dataframe(spark, [], "lang string, text string")
    )
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )
    assert (
        language.identify_languages(documents(spark, [(1, GERMAN)]), empty_model)
        .first()
        .accepted
        is False
    )
