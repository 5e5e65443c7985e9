"""The proximal hinge/L1 model against a plain Python loop."""

import pyarrow.parquet as pq
import pytest

import brute
from mailsift.plans import sgd
from mailsift.sources.tables import table_path


def _rows(folder, split):
    english = {r["word"] for r in pq.read_table(table_path(folder, "stop_words")).to_pylist()
               if r["list_name"] == "english"}
    out = []
    for r in pq.read_table(table_path(folder, "mail_archive")).to_pylist():
        if r["message"] in (None, "") or r["class"] is None:
            continue
        label = brute.clean_label(r["class"])
        if label not in ("spam", "ham") or brute.split_of(r["msg_id"]) != split:
            continue
        x = {}
        for t in brute.remove_words(brute.tokenize_regex(r["message"]), english):
            x[t] = x.get(t, 0) + 1
        out.append((r["msg_id"], 1 if label == "spam" else -1, x))
    return out


def _as_dict(df):
    rows = df.collect()
    b = [r.weight for r in rows if r.term is None]
    assert len(b) == 1
    return {r.term: r.weight for r in rows if r.term is not None}, b[0]


@pytest.mark.parametrize("steps,job", [(1, sgd.sgd_partial_fit), (20, sgd.sgd_train_epochs)])
def test_weights_match_python(spark, small, steps, job):
    rows = _rows(small, "train")
    w_want, b_want = brute.sgd_steps([(y, x) for _, y, x in rows], steps)
    w_got, b_got = _as_dict(job(spark, small))
    assert b_got == pytest.approx(b_want, abs=1e-9)
    assert set(w_got) == set(w_want)
    for t in w_want:
        assert w_got[t] == pytest.approx(w_want[t], abs=1e-9)


def test_holdout_scores(spark, small):
    w, b = brute.sgd_steps([(y, x) for _, y, x in _rows(small, "train")], 20)
    got = {r.msg_id: (r.margin, r.prediction) for r in sgd.sgd_holdout_scores(spark, small).collect()}
    test = _rows(small, "test")
    assert set(got) == {m for m, _, _ in test}
    for m, _, x in test:
        margin = b + sum(w.get(t, 0.0) * c for t, c in x.items())
        assert got[m][0] == pytest.approx(margin, abs=1e-9)
        assert got[m][1] == ("spam" if margin > 0 else "ham")
