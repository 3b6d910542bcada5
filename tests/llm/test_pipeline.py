"""The whole pipeline on a small corpus, against plain checks of what it keeps."""

import os
import re

import corpus_pipeline
from opskpi.llm import jobs
from opskpi.llm.decontamination import contamination
from opskpi.sources.tables import scan_table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_pipeline_drops_only_what_its_stages_name(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = scan_table(spark, folder, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    toxic = {r.doc_id for r in jobs.toxicity_job(spark, folder).where("predicted = 1").collect()}
    leaked = {r.doc_id for r in contamination(docs, scan_table(spark, folder, "benchmark")).where("contaminated").collect()}
    assert toxic and leaked and kept and not kept & toxic and not kept & leaked

    sets = {i: shingles(t) for i, t in texts.items() if i not in toxic}
    holders = {}
    for i, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(i)
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        for j in {j for s in own for j in holders[s] if j < i}:
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]):
                group[root(i)] = root(j)
    without_words = [i for i in sets if not sets[i]]
    for text in {texts[i] or "" for i in without_words}:
        same = [i for i in without_words if (texts[i] or "") == text]
        group.update({i: same[0] for i in same})
    members = {}
    for i in sets:
        members.setdefault(root(i), set()).add(i)
    # One of each group stays, unless that one holds benchmark passages.
    for own in members.values():
        assert len(own & kept) == 1 or (not own & kept and own & leaked), own
