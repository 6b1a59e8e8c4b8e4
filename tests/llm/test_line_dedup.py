import re
from collections import Counter, defaultdict

from scorelake.llm.line_dedup import LineDedupConfig, drop_template_lines
from scorelake.llm.queries import read_documents, without_template_lines
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    sort_rows,
    generate_prose,
    words,
)


def brute_force(rows, config=LineDedupConfig()):
    def normalize_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        has_word = any(
            any(map(str.isalpha, token)) and not re.search("[0-9]", token)
            for token in tokens
        )
        return tuple(
            re.sub("[0-9]+", "<*>", token) if has_word else token for token in tokens
        )

    def has_enough_chars(constants):
        return (
            sum(len(token) for _, token in constants if "<*>" not in token)
            >= config.constant_characters
        )

    leaves = defaultdict(set)
    templates = {}
    docs_by_template = defaultdict(set)
    depth = config.leading_tokens
    for tokens in {
        normalize_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {()}:
        templates[tokens] = [tokens]
        leaves[len(tokens), tokens[:depth]].add(tokens)
        if len(tokens) > depth:
            leaves[len(tokens), "wildcard", tokens[depth : 2 * depth + 1]].add(tokens)
    for leaf, patterns in leaves.items():
        support = Counter(field for tokens in patterns for field in enumerate(tokens))
        for tokens in patterns:
            shared = sorted(
                (field for field in enumerate(tokens) if support[field] > 1),
                key=lambda f: -support[f],
            )
            min_constants, all_shared = -(
                -config.constant_percent * len(tokens) // 100
            ), frozenset(shared)
            candidates = [
                frozenset(shared[:min_constants]),
                all_shared,
                *(all_shared - {field} for field in shared),
            ]
            templates[tokens] += [
                (leaf, constants)
                for constants in candidates
                if len(constants) >= min_constants and has_enough_chars(constants)
            ]
    variant_counts = Counter(
        template
        for line_templates in templates.values()
        for template in set(line_templates)
    )
    for tokens, (exact, *generalized) in templates.items():
        if config.constant_percent * len(tokens) <= 200:
            templates[tokens] = [
                exact,
                *(t for t in generalized if variant_counts[t] >= config.min_documents),
            ]
    for row in rows:
        for tokens in filter(None, map(normalize_line, (row[1] or "").split("\n"))):
            for template in templates[tokens]:
                docs_by_template[template].add(tuple(row))
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        doc_freqs = [
            max(
                (
                    len(docs_by_template[t])
                    for t in templates.get(normalize_line(line), [])
                ),
                default=0,
            )
            for line in lines
        ]
        dropped_lines = [
            i
            for i, doc_freq in enumerate(doc_freqs)
            if doc_freq >= config.min_documents
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_lines
        )
        yield doc_id, None if text is None else cleaned_text, len(lines), dropped_lines


def test_generalizes_variable_fields_and_handles_edge_cases(spark):
    names = words(1, 300)
    rows = [
        (
            i,
            f"Posted by {names[i]} in the general forum\n{generate_prose(i, 12)}\n\n Page {i}  of 300\r",
        )
        for i in range(300)
    ]
    rows += [
        (300, "Posted by nobody who reads this page"),
        (301, None),
        (302, ""),
        (303, "only here\n" * 9),
    ]
    rows += [(304, "in one repeated row")] * 6 + [
        (None, "Page 1 of 2"),
        (305, f"{generate_prose(999, 50_000)}\nPage 7 of 9"),
    ]
    rows += [
        (310 + i, "in five documents" + "\nin four documents" * (i < 4))
        for i in range(5)
    ]
    cleaned_df = drop_template_lines(create_documents_df(spark, rows))
    actual = collect_sorted(cleaned_df, "doc_id", "text", "n_lines", "dropped_lines")
    assert actual == sort_rows(brute_force(rows))
    texts = {doc_id: text for doc_id, text, _, _ in actual}
    assert (texts[7], texts[300], texts[310]) == (
        f"{generate_prose(7, 12)}\n",
        rows[300][1],
        "in four documents",
    )
    assert cleaned_df.columns == [
        *create_documents_df(spark, []).columns,
        "n_lines",
        "dropped_lines",
    ]


def test_keeps_unrelated_lines_and_drops_short_or_variable_prefix_templates(spark):
    # The URLs, names and bylines are synthetic.
    retained = [
        "北京在2008年举办了奥运会。",
        "这座桥长1500米。",
        "他今年35岁了。",
        "東京には23の区がある。",
        "ฉันมีแมว2ตัว",
    ]
    retained += [f"Note: {line}" for line in retained] + [
        f"https://site{i}.example/{i}" for i in range(5)
    ]
    retained += [
        "H2O CO2 O3",
        "1990 2000 2010",
        "A4 B5 C6",
        "3 + 4",
        "5 + 6",
        "7 + 8",
        "9 + 1",
        "2 + 2",
        "x1 y2 z3",
    ]
    retained += [f"It is {word}" for word in "late cold mine over blue wrong".split()]
    names = sorted(set(words(1, 300)))
    boilerplate = (
        [f"Posted by {name}" for name in names[:50]]
        + ["2024-01-01"] * 5
        + [f"Chapter {i}" for i in range(5)]
    )
    boilerplate += [
        f"Written by {first} {last} for Reuters"
        for first, last in zip(names[:50], names[50:])
    ]
    boilerplate += [
        f"User {name} logged in from the main office" for name in names[:50]
    ]
    boilerplate += [
        f"{first} {last} commented on this post"
        for first, last in zip(names[:50], names[50:])
    ]
    actual = (
        drop_template_lines(
            create_documents_df(spark, list(enumerate(retained + boilerplate)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == retained + [""] * len(boilerplate)


def test_finds_all_templates_in_large_leaf(spark):
    # Synthetic forum and log lines.
    names = sorted(set(words(1, 300)))
    boilerplate = [f"Posted by {name} in the general forum" for name in names]
    boilerplate += [
        f"Posted by {name} on{tag} at{tag} to{tag} for{tag}"
        for tag in names[:40]
        for name in names[:5]
    ]
    boilerplate += [
        f"Session of {names[i]} was{tag} by{tag} in{tag} {names[-i]}"
        for tag in "abcdefgh"
        for i in range(30)
    ]
    boilerplate += [
        "Posted by Ann under this old thread",
        "Posted by Bob under this old thread",
    ] * 3
    retained = [f"Posted by {generate_prose(seed, 5)}" for seed in range(2000)]
    retained += [f"Posted by {name} from only four documents" for name in names[:4]]
    rows = list(enumerate(boilerplate + retained))
    actual = collect_sorted(
        drop_template_lines(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "dropped_lines",
    )
    assert [text for _, text, _, _ in sorted(actual)] == [""] * len(
        boilerplate
    ) + retained
    assert actual == sort_rows(brute_force(rows))


def test_matches_brute_force_on_documents_table(spark, tiny_dir):
    expected = brute_force(
        read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    )
    actual = collect_sorted(without_template_lines(spark, tiny_dir), "*")
    assert actual == sort_rows(
        (*row, len(dropped_lines)) for *row, dropped_lines in expected
    )


def test_handles_empty_input(spark):
    assert drop_template_lines(create_documents_df(spark, [])).collect() == []
