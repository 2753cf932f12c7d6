import pytest

from tests.llm.texts import EDGE_CASE_ROWS, prose, to_multiset
from wardledger.llm import queries, sampling
from wardledger.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)

LABELLED_SCHEMA = "lang string, text string"


def mirrored(seed: int, words: int) -> str:
    """Generate text in a second synthetic language by shifting letters into the Cyrillic range."""
    return "".join(
        char if char == " " else chr(ord(char) + 0x3CF) for char in prose(seed, words)
    )


@pytest.fixture(scope="module")
def dictionaries(table):
    rows = [("aa", prose(n, 60)) for n in range(100, 200)]
    rows += [("bb", mirrored(n, 60)) for n in range(100, 200)]
    rows += [
        (None, "no language"),
        ("cc", None),
        ("cc", ""),
        ("cc", "?!"),
        *[rows[0]] * 200,
    ]
    return fit_dictionaries(table(LABELLED_SCHEMA, *rows))


def test_predicts_language_whose_dictionary_compresses_best(
    documents, dictionaries, tiny_batches
):
    assert sorted(dictionaries) == ["aa", "bb"]
    rows = [(n, (mirrored if n % 2 else prose)(n, 20).upper()) for n in range(40)]
    rows += [(41, f"{prose(1, 300)} {mirrored(2, 30_000)}")]
    for row in identify_languages(documents(*rows), dictionaries).collect():
        assert (row.lang_pred, row.rejected) == (
            "bb" if row.doc_id % 2 else "aa",
            False,
        )
        assert 0 < row.score <= 1


def test_texts_without_letters_are_undetermined(documents, dictionaries):
    predictions = identify_languages(documents(*EDGE_CASE_ROWS), dictionaries).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert to_multiset(
        row for row in predictions if row.lang_pred == "und"
    ) == to_multiset((n, "und", 0.0, True) for n in (1, 2, 3, None, 8))


def test_tie_predicts_first_language_but_is_rejected(documents, dictionaries):
    identical_dicts = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    assert identify_languages(
        documents((1, prose(1, 50))), identical_dicts
    ).collect() == [(1, "aa", 0, True)]


def test_drop_unidentified_preserves_columns_and_supports_one_language(
    documents, dictionaries
):
    docs_df = documents(
        (1, prose(1, 50)), (1, prose(1, 50)), (2, "日本語のテキスト"), (3, None)
    )
    identified_df = drop_unidentified(docs_df, {"aa": dictionaries["aa"]})
    assert identified_df.collect() == docs_df.where("doc_id = 1").collect()


def test_handles_empty_inputs(documents, table, dictionaries):
    assert fit_dictionaries(table(LABELLED_SCHEMA)) == {}
    assert identify_languages(documents((1, "word")), {}).collect() == [
        (1, "und", 0, True)
    ]
    assert identify_languages(documents(), dictionaries).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(table, monkeypatch):
    labelled_df = table(
        LABELLED_SCHEMA,
        *[("aa", prose(n, 90)) for n in range(900)],
        ("bb", mirrored(1, 90)),
    )
    fitted_dicts = fit_dictionaries(labelled_df, texts_per_language=20)
    assert fitted_dicts == fit_dictionaries(
        labelled_df.repartition(5), texts_per_language=20
    )
    assert 5 * 256 < len(fitted_dicts["aa"]) < 40 * 256 and fitted_dicts["bb"]
    monkeypatch.setattr(sampling, "MAX_CLASSES", 1)
    with pytest.raises(ValueError, match="distinct values"):
        fit_dictionaries(labelled_df)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus}
    held_out = (
        queries.language_predictions(spark, medium_dir).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
