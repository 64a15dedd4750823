"""Account and social security numbers among other text. All numbers are made up or published examples."""

from __future__ import annotations

from spendlake.llm import pii


def test_account_numbers_end_at_their_length_and_lists_share_a_context_word(spark):
    listed = ", ".join(f"{n}23-45-6789" for n in range(1, 9))
    texts = ["Pay BE68 5390 0754 7034 BIC", "IBAN NO93 8601 1117 947 OR", "SSN: 123-45-6789, 987-65-4321.",
             f"SSN: {listed}", "Part 123-45-6789, 987-65-4321."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = [r.text for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert clean == ["Pay [iban] BIC", "IBAN [iban] OR", "SSN: [ssn], [ssn].",
                     "SSN: " + ", ".join(["[ssn]"] * 8), texts[4]]
    found = pii.find(docs).orderBy("doc_id").collect()
    assert [len(r.pii_spans) for r in found] == [1, 1, 2, 8, 0]


def test_one_context_word_serves_a_long_list(spark):
    numbers = [f"{100 + i % 900}-45-{1000 + i}" for i in range(1_000)]
    docs = spark.createDataFrame([(1, "SSN:\n" + "\n".join(numbers) + " and some more words that are not about them 100-45-1000")],
                                 "doc_id int, text string")
    text = pii.redact(docs).first().text
    assert text.count("[ssn]") == 1_000 and text.endswith("them 100-45-1000")
    assert len(pii.find(docs).first().pii_spans) == 1_000
