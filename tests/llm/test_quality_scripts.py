"""Quality of texts in scripts written without spaces. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spendlake.llm import quality

CHINESE = "今天天气很好我们一起去公园散步看见许多人在湖边唱歌孩子们放风筝老人下棋"
THAI = "วันนี้อากาศดีเราไปเดินเล่นที่สวนสาธารณะด้วยกันเห็นผู้คนมากมายร้องเพลงริมทะเลสาบ"
ENGLISH = "the a of river town people walked along and saw an old house near water while rain fell over hills".split()


def test_prose_without_spaces_is_kept(spark):
    rng = random.Random(2)

    def prose(letters):
        return "。".join("".join(rng.choices(letters, k=25)) for _ in range(12))

    def english():
        return ". ".join(" ".join(rng.choices(ENGLISH, k=12)) for _ in range(8)) + "."

    unspaced = [prose(CHINESE) for _ in range(10)] + [prose(THAI) for _ in range(10)]
    noise = ["".join(rng.choice("#%&*~^ ab") for _ in range(400)) for _ in range(40)]
    texts = unspaced + noise + [english() for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = {r.doc_id for r in docs.filter(quality.score(F.col("text"), quality.fit(docs)) >= 0.5).collect()}
    assert kept == set(range(len(texts))) - set(range(20, 60))
