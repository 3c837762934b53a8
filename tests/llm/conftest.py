"""Fixtures that provide directories of corpus tables."""

import random

import pytest

from tests.llm.corpora import (
    generate_edge_case_documents,
    generate_text,
    write_input_tables,
)


@pytest.fixture(scope="session")
def corpus_folder(retail_folder) -> str:
    """Return the generated corpus directory, which is shared with the retail tables."""
    return retail_folder


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(1)
    documents = generate_edge_case_documents()
    long_texts = [
        text.split() for _, text, *_ in documents if text and len(text.split()) > 50
    ]
    items = [
        (n * 7, " ".join(words[5 : 8 + n]).title())
        for n, words in enumerate(long_texts[:24])
    ]
    items += [
        items[0],
        (None, " ".join(long_texts[30][:20])),
        (2, None),
        (3, "?!"),
        (4, "X"),
    ]
    page = f"<p>{generate_text(rng, 40, 'cc')}</p>\r\n\r\nWARC/1.1\r\n"
    payloads = [
        page,
        None,
        "",
        page,
        *["é" * 50, "x" * 99] * 2,
        generate_text(rng, 50_000),
        page,
    ]
    pages = [
        (9 - n, f"https://shop.example/{n} ü\r\n", html)
        for n, html in enumerate(payloads)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        benchmark=items,
        labels=[(1, 0), (1, 1), (4, None), (None, 1), (7, 0), (1000, 1), (5555, 1)],
        pages=[*pages, pages[-1], pages[0], (None, None, page), (None, None, None)],
    )
