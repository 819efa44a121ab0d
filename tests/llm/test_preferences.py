from marketframe.llm.preferences import preference_completions

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"


def test_common_turns_are_the_prompt(spark):
    # Conversations made up for the test.
    start = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "2+2?")]
    turns = [(1, side, *t) for side in ("chosen", "rejected") for t in start]
    turns += [(1, "chosen", 3, "assistant", "4"), (1, "rejected", 3, "assistant", "5"), (1, "rejected", 4, "user", "No."), (1, "chosen", 3, "assistant", "4")]
    turns += [(2, "chosen", 0, "user", "only one side"), (None, "chosen", 0, "user", "x"), (1, "other", 0, "user", "x"), (1, "chosen", None, "user", "x")]
    row, = preference_completions(spark.createDataFrame([(*t, "clash") for t in turns], SCHEMA)).collect()
    assert (row["pair_id"], row["prompt_turns"]) == (1, 3)
    assert row["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n2+2?<|end|>\n"
    assert [tuple(s) for s in row["chosen"]] == [("<|assistant|>\n", False), ("4<|end|>\n", True)]
    assert [tuple(s) for s in row["rejected"]] == [("<|assistant|>\n", False), ("5<|end|>\n", True), ("<|user|>\n", False), ("No.<|end|>\n", False)]


def test_odd_conversations(spark):
    # Made up for the test: a side that is a prefix of the other, different first turns, nulls and marks in texts.
    turns = [(1, "chosen", 0, "user", "a"), (1, "rejected", 0, "user", "a"), (1, "rejected", 1, "assistant", None),
             (2, "chosen", 0, None, "<|end|>"), (2, "rejected", 0, "user", "<|end|>")]
    table = spark.createDataFrame([(*t, None) for t in turns], SCHEMA)
    one, two = sorted(preference_completions(table).collect())
    assert (one["prompt_turns"], one["chosen"], [tuple(s) for s in one["rejected"]]) == (1, [], [("<|assistant|>\n", False), ("<|end|>\n", True)])
    assert (two["prompt_turns"], two["prompt"], two["chosen"][0]["text"], two["chosen"][1]["text"]) == (0, "", "<|unknown|>\n", "< |end|><|end|>\n")
    assert preference_completions(table.limit(0)).collect() == []
