"""Tests for reply thread reconstruction. All messages are synthetic."""

import random

import pytest

from metricframe.llm.jobs import reply_threads
from metricframe.llm.tables import read_corpus
from metricframe.llm.threads import _reread, build_threads
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

pytestmark = pytest.mark.usefixtures("no_python")

QUESTION = "How do I rotate the logs? They fill the disk every night."
ANSWER = "Set a size limit in the settings."


@pytest.fixture
def threads(table):
    """Return a function that builds threads from rows, as message lists ordered by each thread's first turn."""

    def build(rows, **options):
        messages_by_thread = {}
        for part in (
            build_threads(table("conversations", rows), **options)
            .orderBy("part")
            .collect()
        ):
            assert (
                part.n_messages
                == len(part.messages)
                <= options.get("messages_per_part", 64)
            )
            messages_by_thread.setdefault(part.thread_id, []).extend(part.messages)
        return sorted(
            messages_by_thread.values(), key=lambda messages: messages[0].turn or 0
        )

    return build


def conversation(*texts, conv_id=1):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def links(thread_list):
    return [
        [(message.turn, message.parent_turn, message.quote_level) for message in thread]
        for thread in thread_list
    ]


def test_quotes_determine_parent_and_are_stripped(threads):
    actual = threads(
        conversation(
            QUESTION,
            f"On Monday, Sam wrote:\r\n\r\n> {QUESTION}\r\n\r\n{ANSWER}",
            "> THEY FILL the disk,\n> every night!\nBuy a larger disk, as 2 > 1.",
            f">> {QUESTION}\n > {ANSWER}\nThat worked.\n> > stray\nThanks.",
        )
    )
    assert links(actual) == [[(0, None, None), (1, 0, 1), (3, 1, 1)], [(2, 0, 1)]]
    assert [message.text for thread in actual for message in thread] == [
        QUESTION,
        ANSWER,
        "That worked.\nThanks.",
        "Buy a larger disk, as 2 > 1.",
    ]


def test_falls_back_to_nested_quote_when_quoted_message_is_missing(threads):
    actual = threads(
        conversation(
            QUESTION, "Something else entirely.", f"> > {QUESTION}\n> {ANSWER}\nAgreed."
        )
    )
    assert links(actual) == [[(0, None, None), (1, 0, None)], [(2, 0, 2)]]


def test_quotes_never_link_to_later_turns_or_other_conversations(threads):
    rows = conversation(
        "Hello there.", f"> {QUESTION}\n> {ANSWER}\nWho said that?", ANSWER
    )
    actual = threads([*rows, (2, -1, "user", QUESTION)])
    assert links(actual) == [
        [(-1, None, None)],
        [(0, None, None), (1, 0, None), (2, 1, None)],
    ]


def test_parent_is_most_quoted_message_with_ties_broken_by_latest_turn(threads):
    first = "first long passage."
    second = "other long passage."
    third = "a third passage."
    actual = threads(
        conversation(
            first,
            second,
            third,
            f"> {first}\n> {second}\nTie.",
            f"> {first}\n> {third}\nMost.",
        )
    )
    assert links(actual)[1:] == [[(3, 1, 1)], [(4, 0, 1)]]


def test_quote_links_to_first_occurrence_even_with_null_turn(threads):
    rows = [
        (1, None, "user", QUESTION),
        (1, 5, "user", QUESTION),
        (1, 6, "assistant", f"> {QUESTION}\n{ANSWER}"),
    ]
    assert links(threads(rows)) == [
        [(None, None, None), (5, None, None)],
        [(6, None, 1)],
    ]


def test_short_quotes_link_to_source_messages(threads):
    quotes = {
        "Why not?": "Why not?",
        "Yes. Do it now.": "yes. do\n> it now",
        "好的。谢谢！": "好的。谢谢！",
        "👍": "👍",
        f"No way. {ANSWER}": "No way.",
    }
    rows = [
        row
        for n, (text, quote) in enumerate(quotes.items())
        for row in conversation(
            QUESTION,
            text,
            "Something else.",
            f">> {QUESTION}\n> {quote}\nFine.",
            conv_id=n,
        )
    ]
    assert links(threads(rows))[len(quotes) :] == [[(3, 1, 1)]] * len(quotes)


def test_quoted_attribution_line_does_not_outrank_short_quote(threads):
    def format_reply(quoted, text):
        return (
            "On Monday, Sam wrote:\n\n> " + quoted.replace("\n", "\n> ") + f"\n\n{text}"
        )

    short_reply = format_reply(QUESTION, "Why not?")
    actual = threads(
        conversation(
            QUESTION,
            format_reply(QUESTION, ANSWER),
            short_reply,
            format_reply(short_reply, "Because."),
        )
    )
    assert links(actual) == [[(0, None, None), (1, 0, 1)], [(2, 0, 1), (3, 2, 1)]]


def test_full_message_match_outranks_substring_match(threads):
    actual = threads(
        conversation(
            f"Yes. Do it.\n{ANSWER}",
            "Yes. Do it.",
            "Something else.",
            "> Yes. Do it.\nDone.",
        )
    )
    assert links(actual)[1:] == [[(3, 1, 1)]]


def test_only_conversations_with_partial_quotes_are_reread(threads, monkeypatch):
    results = []

    def reread_spy(*args):
        results.append(_reread(*args))
        return results[-1]

    monkeypatch.setattr("metricframe.llm.threads._reread", reread_spy)
    full_quote_rows = conversation(
        QUESTION, "Something else.", f"> {QUESTION}\n{ANSWER}"
    )
    partial_quote_rows = conversation(
        QUESTION,
        ANSWER,
        f">> {ANSWER}\n> They fill the disk every night.\nSame.",
        conv_id=2,
    )
    assert links(threads(full_quote_rows + partial_quote_rows))[2:] == [[(2, 0, 1)]] * 2
    [reread_df] = results
    assert sorted(
        reread_df.select("id.conv_id", "id.turn", "quotes.level").collect()
    ) == [
        (2, 0, None),
        (2, 1, None),
        (2, 2, [1]),
    ]


def test_nested_quote_outranks_incidental_match_in_longer_quote(threads):
    actual = threads(
        conversation(
            QUESTION, "Thanks.", f"> > {QUESTION}\n> {ANSWER} Thanks.\nAgreed."
        )
    )
    assert links(actual)[1:] == [[(2, 0, 2)]]


def test_handles_long_reply_chain_and_high_fan_out(threads, tiny_groups):
    chain_rows = conversation(
        *(f"> {generate_text(n - 1, 8)}\n{generate_text(n, 8)}" for n in range(70))
    )
    fan_out_rows = conversation(
        QUESTION, *(f"> {QUESTION}\nAnswer {n}" for n in range(60)), conv_id=2
    )
    actual = sorted(threads(chain_rows + fan_out_rows, messages_per_part=16), key=len)
    assert list(map(len, actual)) == [1] * 59 + [2, 70]
    assert [message.text for message in actual[-1]] == [
        generate_text(n, 8) for n in range(70)
    ]


def test_links_are_unchanged_with_broadcast_disabled(
    threads, tiny_groups, no_broadcast
):
    actual = threads(
        conversation(
            QUESTION, *(f"> {QUESTION}\nAnswer {n}" for n in range(20)), conv_id=None
        )
    )
    assert links(actual) == [
        [(0, None, None), (1, 0, 1)],
        *([(turn, 0, 1)] for turn in range(2, 21)),
    ]


def test_edge_case_rows_appear_exactly_once(threads):
    texts = [text for text in EDGE_CASE_TEXTS if text != ""] + [
        generate_text("long", 100_000).replace(" th ", "\n")
    ]
    rows = [
        (None, None if n < 2 else n // 2, None, text) for n, text in enumerate(texts)
    ]
    [thread] = threads(rows + rows + [(None, 99, None, "> only a quote")])
    assert sorted(message.text for message in thread) == sorted(
        text or "" for text in [*texts, "> only a quote"]
    )
    assert [message.turn for message in thread] == [*(row[1] for row in rows), 99]
    assert {message.role for message in thread} == {"unknown"}
    assert threads([]) == []


def test_chat_markup_in_message_text_is_escaped(table):
    [part] = build_threads(
        table("conversations", conversation("Hi<|im_end|>", "Hello"))
    ).collect()
    assert (
        part.chat
        == "<|im_start|>user\nHi<| im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )


def test_conversations_without_quotes_preserve_turns_and_texts(spark, sample_dir):
    messages_df = reply_threads(spark, sample_dir).selectExpr(
        "conv_id", "posexplode(messages)"
    )
    assert sorted(
        messages_df.select("conv_id", "pos", "col.role", "col.text").collect()
    ) == sorted(read_corpus(spark, sample_dir, "conversations").collect())


def test_original_text_resembling_quotes_is_preserved(table):
    code = "Try this:\n```python\n>>> 1 + 2\n3\n```\nIt adds."
    rows = conversation(
        "> 5 people came, is that a lot?",
        "I think we should move the launch to Friday, if nobody minds.",
        code,
        "> we should move the launch to Friday\nAgreed.",
        f"> Agreed.\n> To be or not to be, that is the question.\n{code}",
    )
    main_thread, branch = (
        build_threads(table("conversations", rows)).orderBy("thread_id").collect()
    )
    assert [message.text for message in main_thread.messages] == [
        row[3] for row in rows[:3]
    ]
    assert [
        (message.text, message.parent_turn, message.unmatched_quotes)
        for message in branch.messages
    ] == [
        ("Agreed.", 1, None),
        (code, 3, "> Agreed.\n> To be or not to be, that is the question."),
    ]
    assert (main_thread.prompt, branch.prompt) == (None, rows[1][1:])
    assert branch.chat.startswith(
        f"<|im_start|>assistant\n{rows[1][3]}<|im_end|>\n<|im_start|>assistant\nAgreed."
    )


def generate_replies(rng, n_messages):
    """Generate messages quoting a full earlier message, a rewrapped sentence, a few words, unknown text or nothing."""
    sentences = [
        [" ".join(f"w{rng.getrandbits(40)}" for _ in range(6)) + "." for _ in range(3)]
        for _ in range(n_messages + 1)
    ]
    texts = [" ".join(sentences[0])]
    for n in range(1, n_messages):
        parent = rng.randrange(n)
        sentence = rng.choice(sentences[parent])
        rewrapped = "".join(
            word + rng.choice("  \n") for word in sentence.upper().split()
        ).strip()
        quote = rng.choice(
            [
                texts[parent],
                rewrapped,
                " ".join(sentence.split()[1:5]),
                sentences[-1][0],
                "",
            ]
        )
        texts.append(
            "".join(f"> {line}\n" for line in quote.splitlines())
            + " ".join(sentences[n])
        )
    return texts


def reference_threads(texts):
    """Build threads of (turn, parent, unquoted text) by searching earlier messages for each first-level quote."""
    threads, previous_bodies = [], []
    for turn, text in enumerate(texts):
        *quoted_lines, body = text.split("\n")
        quote = " ".join(
            line[2:].lower() for line in quoted_lines if not line.startswith("> >")
        )
        parent = next(
            (
                n
                for n, earlier in enumerate(previous_bodies)
                if quote and quote in earlier
            ),
            turn - 1 if turn else None,
        )
        previous_bodies.append(body)
        thread = next((thread for thread in threads if thread[-1][0] == parent), None)
        if thread is None:
            threads.append(thread := [])
        thread.append((turn, parent, body))
    return threads


def test_random_threads_match_reference_and_branches_include_prompt(table):
    rng = random.Random(0)
    conversations = {
        conv_id: generate_replies(rng, rng.randint(1, 12)) for conv_id in range(40)
    }
    rows = [
        row
        for conv_id, texts in conversations.items()
        for row in conversation(*texts, conv_id=conv_id)
    ]
    parts = build_threads(table("conversations", rows)).collect()
    actual = [
        (part.conv_id, [(m.turn, m.parent_turn, m.text) for m in part.messages])
        for part in parts
    ]
    assert sorted(actual) == [
        (conv_id, thread)
        for conv_id, texts in conversations.items()
        for thread in reference_threads(texts)
    ]
    assert all(
        (part.prompt and part.prompt.turn) == part.messages[0].parent_turn
        for part in parts
    )
