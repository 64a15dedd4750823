from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.functions.vocabulary import load_vocabulary
from spendlake.operators.suggest import category_suggest, words
from spendlake.sources.tables import Tables
from tests import fixtures as fx


def test_word_split(spark):
    df = spark.createDataFrame([("Café  Ünïcode-Shop", "Receipt from Café")], "v string, d string")
    [row] = df.select(words(F.col("v"), F.col("d")).alias("w")).collect()
    assert row.w == ["café", "ünïcode", "shop", "receipt", "from"]


def test_suggestions_cover_targets_and_beat_chance(spark, sf_dir):
    t = Tables(spark, sf_dir)
    vocab = load_vocabulary(t.categories, "personal")
    tx = t.expenses
    out = category_suggest(tx, vocab)
    got = out.join(tx.select("id", "category"), "id").collect()
    labelled = set(vocab.categories)
    expected_ids = {r.id for r in tx.select("id", "category").collect()
                    if r.category not in labelled or r.id % 10 == 0}
    assert {r.id for r in got} == expected_ids
    assert all(r.suggested in labelled for r in got)
    held = [r for r in got if r.held_out]
    assert held and all(r.category in labelled for r in held)
    accuracy = sum(r.suggested == r.category for r in held) / len(held)
    assert accuracy >= 0.55


def test_rows_without_words_get_the_most_common_class(spark):
    rows = fx.ledger_rows() + [(50, 1, None, None, None, None, None, False, "import", None, fx.T0)]
    tx = spark.createDataFrame(rows, schemas.EXPENSES)
    out = {r.id: r.suggested for r in category_suggest(tx, load_vocabulary(
        fx.categories(spark), "personal")).collect()}
    assert out[50] == "Food"
