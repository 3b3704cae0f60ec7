from __future__ import annotations

from starloom.texts.counts import explode_annotations, count_nouns
from starloom.texts.tagging import tag_words, train_tagger
from tests.support import make_df, collect_sorted_rows


def test_counts_common_and_proper_nouns_separately(spark):
    tagged_words = [
        ("NNP", "Port"),
        ("NN", "Port"),
        ("NNS", "seas"),
        ("NNS", "seas"),
        ("DT", "the"),
    ]
    tokens = [{"result": tag, "metadata": {"word": word}} for tag, word in tagged_words]
    annotated_df = make_df(
        spark,
        [([*tokens, None],), ([],), (None,)],
        "pos array<struct<result string, metadata map<string, string>>>",
    )
    expected = [("common", "Port", 1), ("common", "seas", 2), ("proper", "Port", 1)]
    assert (
        collect_sorted_rows(count_nouns(explode_annotations(annotated_df))) == expected
    )


def test_unseen_words_are_tagged_by_shape_and_suffix(spark, tmp_path):
    corpus = """
        the/DT ships/NNS sailed/VBD slowly/RB to/TO Lisbon/NNP
        a/DT watch/NN and/CC a/DT watch/NN to/TO watch/VB the/DT station/NN
    """
    tokens_df = make_df(
        spark, [token.split("/") for token in corpus.split()], "word string, tag string"
    )
    train_tagger(tokens_df, str(tmp_path))

    texts = [
        (1, "Émile quickly fixed the nation, 2 clocks; a watch. Oh"),
        (2, None),
        (3, " "),
    ]
    tagged_df = tag_words(make_df(spark, texts, "doc int, text string"), str(tmp_path))
    assert [f"{word}/{tag}" for _, _, word, tag in collect_sorted_rows(tagged_df)] == (
        "Émile/NNP quickly/RB fixed/VBD the/DT nation/NN clocks/NNS a/DT watch/NN Oh/NN".split()
    )
    assert ("common", "clocks", 1) in collect_sorted_rows(count_nouns(tagged_df))
