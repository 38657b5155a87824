"""Quality measures against plain Python on small made-up texts."""

import re

from domainsignals.llm.quality import judge, keep_good

GOOD = " ".join(f"the w{i} of words{i} and more" for i in range(20))
TEXTS = [None, "", "  \n ", "one", "a b c a b c", "x y\nx y\n\n \nx  y\nx y", "# $5 <b> | & *", "é b \x0b c\x1fd", GOOD,
         "again and again the " * 40, GOOD + " ### $$$ %%% &&& ***" * 20, "A B C " * 2 + "D", "𝒳𝒴 𝒳𝒴 𝒳𝒴 𝒳𝒴"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in judge(docs).collect()}
    for k, text in enumerate(TEXTS):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text
        assert not (r.kept and r.base_failed)


def test_good_text_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, m string, n_words int")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.collect()] == [GOOD]
    assert keep_good(docs.limit(0)).count() == 0


def test_stop_words_count_only_where_the_language_has_a_list(spark):
    # Made-up words in place of a language without a list.
    text = " ".join(f"słowo{i} jest{i % 7}x dobre{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "pl"), (2, text, None), (3, text, "en")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_good(docs).collect()} == {1, 2}
    assert {r.doc_id: r.broken_rules for r in judge(docs).collect()} == {1: [], 2: [], 3: ["stop_word_share"]}
    assert judge(docs.limit(0)).count() == 0
