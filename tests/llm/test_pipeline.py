"""The whole corpus pipeline: its output holds the token ids of the documents that stay."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wardbook.llm.frames import read_table
from wardbook.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = [read_table(spark, folder, "documents")]
    for _, step in corpus_pipeline.STAGES:
        docs.append(step(spark, docs[-1], folder).checkpoint())
    return docs


def test_filters_keep_columns_and_only_take_documents_away(stages):
    ids = [{r.doc_id for r in docs.select("doc_id").collect()} for docs in stages]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:])) and ids[-1] == ids[-2] and ids[-1]
    assert all(docs.columns == stages[0].columns for docs in stages[:-1])


def test_sequences_hold_the_texts(stages):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    sequences, documents = defaultdict(dict), defaultdict(dict)
    for r in stages[-1].collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        sequences[r.sequence_id][r.offset] = len(ids)
        documents[r.doc_id][r.start] = ids
    for places in sequences.values():
        assert sorted(places) == [sum(places[b] for b in places if b < a) for a in sorted(places)]
        assert sum(places.values()) <= 2048
    for r in stages[-2].select("doc_id", "text").collect():
        own = np.concatenate([documents[r.doc_id][start] for start in sorted(documents[r.doc_id])])
        assert own.tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
