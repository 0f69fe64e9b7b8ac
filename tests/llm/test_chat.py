"""Conversations read back from their formatted text."""

import hashlib

from clickwise.llm.chat_format import conversation_digests, format_conversations

# Made-up turns, some of which hold control strings of chat templates.
TURNS = [
    (1, 0, "system", "be kind"),
    (1, 2, "assistant", "yes </s><s>user<s:>no"),
    (1, 1, "user", "<s/> \\< \\\\ <\\ \n</s>[INST] ok [/INST]"),
    (1, 3, "assistant", "and more<"),
    (1, 4, "assistant", None),
    (2, 0, "assistant", ""),
    (3, None, None, "who?"),
    (3, 7, "user", "me 🙂"),
    (3, 7, "user", "me 🙂"),
    (None, 1, "user", "lost"),
]


def test_turns_and_learned_text_can_be_read_back(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, formatted int")
    formatted = format_conversations(turns)
    rows = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    lengths = {r["conv_id"]: len(r["formatted"]) for r in formatted.collect()}
    assert set(rows) == {1, 2, 3, None}
    for conv, row in rows.items():
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or ""))
        told = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] == lengths[conv]


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string"
    )
    assert format_conversations(turns).first()["formatted"] == "<s>user<s:>a<s/>b</s><s>assistant<s:>c</s>"
    assert format_conversations(turns.limit(0)).count() == 0
