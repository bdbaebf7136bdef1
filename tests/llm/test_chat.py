"""Folding chat events and reading the formatted text back."""

from haulbill.llm import chat

SAID = "</s>[INST] <|end|> <\\|end|> \\ ok [/INST]<"


def test_events_fold_into_final_messages_that_read_back_exactly(spark):
    # Made-up chat turns: deltas, an edit, a regenerated answer, a repeated delivery, control strings and NULLs.
    rows = [
        (1, 0, 0, "message", "user", "helo"), (1, 0, 1, "edit", "user", "hello "), (1, 0, 2, "delta", "user", SAID),
        (1, 1, 3, "message", "assistant", "draft"), (1, 1, 4, "regenerate", "assistant", None),
        (1, 1, 5, "delta", "assistant", SAID), (1, 1, 5, "delta", "assistant", SAID), (1, 1, 6, "delta", "assistant", "!"),
        (2, 0, 0, "message", None, None), (3, 0, 0, "delta", "assistant", "late é"),
    ]
    events = spark.createDataFrame(rows, "conv_id long, message long, seq long, kind string, role string, text string")
    out = chat.render(chat.fold_events(events))
    got = {
        r.conv_id: ([tuple(t) for t in r.turns], r.learned)
        for r in out.select("conv_id", chat.read_back(out.formatted).alias("turns"), chat.read_loss(out.formatted, out.loss).alias("learned")).collect()
    }
    assert got == {
        1: ([("user", "hello " + SAID), ("assistant", SAID + "!")], SAID + "!"),
        2: ([("", "")], ""),
        3: ([("assistant", "late é")], "late é"),
    }
    assert chat.format_digest(events.limit(0)).count() == 0
