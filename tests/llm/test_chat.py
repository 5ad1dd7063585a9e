import hashlib
import random

from sparkcluster.llm.chat import TURN, escape, format_conversations, format_turns, read_back, text_parts, unescape, unescape_role


def part(kind, **values):
    return {"type": kind, "text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None} | values


def test_any_text_comes_back():
    # made-up texts that imitate the control strings
    rng = random.Random(1)
    pieces = ["<", "|", "\\", "im_end", "|>", "<|im_end|>", "<|im_start|>", "\n", "a"]
    for _ in range(3000):
        texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(9))) for _ in range(4)]
        assert "<|" not in escape(texts[0]) and unescape(escape(texts[0])) == texts[0]
        turns = [{"role": texts[0], "parts": [part("text", text=texts[1]), part("text", text=texts[2])]}, {"role": "assistant", "parts": [part("text", text=texts[3])]}]
        got = format_turns(turns)
        assert [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(got["formatted"])] == [(texts[0], texts[1] + texts[2]), ("assistant", texts[3])]
        assert unescape(got["formatted"][slice(*got["loss"][-1].values())]) == texts[3]


def test_attachments_keep_their_order():
    parts = [part("text", text="see "), part("image", ref="a.png", width=57, height=28), part("audio", ref="b.ogg", seconds=1.5), part("text", text=" and "), part("document", ref="c.pdf", pages=2)]
    got = format_turns([{"role": "user", "parts": parts}])
    assert got["formatted"] == "<|im_start|>user\nsee <|image_0|><|audio_1|> and <|document_2|><|im_end|>\n"
    assert [(a["ref"], a["tokens"]) for a in got["attachments"]] == [("a.png", 3), ("b.ogg", 38), ("c.pdf", 1024)]
    assert got["attached_tokens"] == 1065


def test_rows(spark):
    rows = [(1, 2, "assistant", "later é"), (1, 1, "user", "first"), (1, 2, "assistant", "later é"), (2, None, None, None), (None, 0, "user", "x" * 100_000)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in read_back(format_conversations(text_parts(table))).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert (got[1].n_turns, got[1].turns_sha256) == (3, digest("user\nfirst\n" + "assistant\nlater é\n" * 2))
    assert (got[1].loss_chars, got[1].loss_sha256) == (14, digest("later élater é"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, digest("\n\n"), 0)
    assert format_conversations(text_parts(table.limit(0))).count() == 0
