import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    edge_case_texts,
    generate_text,
    write_table,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    # The contact details and credentials are synthetic test data.
    sensitive_texts = [
        "😀 a@b.co_c@d.org x@y 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255",
        "4111 1111-1111 1111, 4111111111111112 +1 (555) 010-9999",
        "+4111111111111 +4222222222222 +12345678 4111111111111111@pay.example 99999999999.1.1.1",
        "é PassWord = 'hunter22' token:short secret=token=abcdef apikey\":\"abc.def ſecret=abcdefg toKen=abcdefg",
        f"AKIA{'A1' * 8} AKIA{'B' * 15} {'0f' * 12} {'e' * 23} API_KEY={'ab' * 20}",
    ]
    texts = [*edge_case_texts(), *sensitive_texts]
    write_table(
        data_dir,
        "documents",
        DOCUMENTS_SCHEMA,
        [(7 * n - 20, text, None, None, None) for n, text in enumerate(texts)],
    )
    benchmark_items = [
        (10, generate_text("shared", 20).upper()),
        (9, generate_text("shared", 13)),
    ]
    benchmark_items += enumerate(["two, words!", "ha " * 14, None, "?!", "ONE"])
    write_table(data_dir, "benchmark", "item_id long, text string", benchmark_items)
    labels = [(7 * n - 20, [0, 1, None][n % 3], None) for n in range(30)]
    return write_table(
        data_dir, "labels", "doc_id long, quality int, toxic int", labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    write_table(data_dir, "documents", DOCUMENTS_SCHEMA, [])
    write_table(data_dir, "benchmark", "item_id long, text string", [])
    return write_table(data_dir, "labels", "doc_id long, quality int, toxic int", [])


@pytest.fixture(params=["archive_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
