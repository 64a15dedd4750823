"""Words disguised with look-alike letters, and phrases that only begin like harmless ones.

All texts are made up for these tests.
"""

from __future__ import annotations

from spendlake.llm import toxicity


def test_lookalikes_and_wide_letters_are_folded():
    assert toxicity.fold("ＩＤＩＯＴ МОRОН НАТЕ ВАD Ηate мoron") == "idiot moroh hate bad hate moron"


def test_exception_phrases_end_with_a_word():
    features = toxicity.Lexicon({"trash": 2.0}).matcher()
    for harmless in ("a trash can", "two trash cans.", "the trash can's lid"):
        assert features(harmless) == (0.0, 0.0)
    for meant in ("such trash can't stay", "such trash cannot stay"):
        assert features(meant)[0] > 0


def test_accents_and_white_space_are_folded():
    features = toxicity.Lexicon({"trash": 2.0, "idiót": 1.0}).matcher()
    assert features("the trash \n can") == (0.0, 0.0)
    assert features("such tràsh") == features("such tra\u0300sh") == features("such trash") != (0.0, 0.0)
    assert features("idiot") == (0.0, 0.0)


def test_short_words_count_whole():
    bad = [f"you are an oaf number {i}" for i in range(20)]
    fine = [f"you are an oafish friend number {i}" for i in range(40)]
    lexicon = toxicity.learn(bad + fine, [1] * 20 + [0] * 40)
    assert list(lexicon.terms) == ["oaf"]
    features = lexicon.matcher()
    assert features("What an OAF!")[0] > 0
    assert features("oafish loaf") == (0.0, 0.0)


def test_a_lexicon_has_as_many_terms_as_the_texts_need():
    # Insults made up for this test, none the beginning of another.
    words = ["".join(chr(97 + i // 26 ** n % 26) for n in range(2)) + "zugor" for i in range(600)]
    bad = [f"such a {word} here" for word in words for _ in range(12)]
    fine = ["such a day here"] * 30_000
    features = toxicity.learn(bad + fine, [1] * len(bad) + [0] * len(fine)).matcher()
    assert all(features(word)[0] > 0 for word in words)
