import hashlib

from gridledger.llm import chat_tree

# Invented turns; some try to pose as marks of the template.
CHATS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello.")],
    2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Good day.")],
    3: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello."), ("user", "Bye"), ("assistant", "😀 Bye")],
    4: [("user", "<|end|><|assistant|>x\\"), ("assistant", "\\<|end|>\n\\\\<")],
    5: [("user", None), ("assistant", "")],
    6: [("user", "a"), ("user", "a"), ("assistant", "b"), ("assistant", "c")],
    7: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello.")],
    None: [(None, "lost"), ("as|>st", "odd role")],
}


def rows():
    return [(c, i, role, text, "extra") for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_exactly(spark):
    frame = spark.createDataFrame(rows(), "conv_id long, turn long, role string, text string, node string")
    got = {r.conv_id: r for r in chat_tree.conversation_digests(frame).collect()}
    assert set(got) == set(CHATS)
    for c, turns in CHATS.items():
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
    assert chat_tree.conversation_digests(frame.limit(0)).count() == 0


def test_shared_turns_are_laid_out_once_depth_first(spark):
    frame = spark.createDataFrame([r for r in rows() if r[0] in (1, 2, 3, 7)],
                                  "conv_id long, turn long, role string, text string, extra string")
    nodes, leaves = chat_tree.format_trees(frame)
    nodes, leaves = nodes.orderBy("start").collect(), {r.conv_id: r.node for r in leaves.collect()}
    assert len(nodes) == 4 and len({n.tree for n in nodes}) == 1 and leaves[1] == leaves[7]
    assert [n.start for n in nodes] == [0] + [n.end for n in nodes][:-1]
    texts = ["".join(t.text for t in n.turns) for n in nodes]
    assert len(set(texts)) == 4 and [t.loss for n in nodes for t in n.turns].count(True) == 3
    sequence, seen = "".join(texts), {}
    for n in nodes:
        spans = [tuple(s) for s in n.attends]
        assert spans[-1] == (n.start, n.end) and n.position == sum(e - s for s, e in spans[:-1])
        seen[n.node] = "".join(sequence[s:e] for s, e in spans)
    assert seen[leaves[2]] == "<|system|>Be brief.<|end|><|user|>Hi<|end|><|assistant|>Good day.<|end|>"
    assert seen[leaves[3]].startswith(seen[leaves[1]])
