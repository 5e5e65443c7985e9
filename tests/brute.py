"""Plain-Python versions of the pipeline's rules, used as test oracles.

They follow the documented semantics row by row, with no Spark involved,
so the distributed operators can be checked against them on real tables.
"""

from __future__ import annotations

import hashlib
import json
import re


class _Pairs(list):
    """Marks a decoded JSON object (kept as ordered key/value pairs)."""


class _Number(str):
    """A JSON number as it was written."""


def _pairs(items):
    return _Pairs(items)


def _collapse(pairs):
    """First position, last value for repeated keys."""
    order, value = [], {}
    for k, v in pairs:
        if k not in value:
            order.append(k)
        value[k] = v
    return [(k, value[k]) for k in order]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str) and not isinstance(v, _Number):
        return v
    if v is True:
        return "true"
    if v is False:
        return "false"
    return str(v) if isinstance(v, _Number) else _nested(v)


def _nested(v):
    """JSON text of a value inside a field, with numbers as they were written."""
    if isinstance(v, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_nested(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_nested, v)) + "]"
    return str(v) if isinstance(v, _Number) else json.dumps(v, ensure_ascii=False)


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def decode_line(value):
    """None for a bad line, else a list of (key, fields) with fields None or a
    list of (name, text) pairs."""
    if value is None:
        return None
    try:
        doc = json.loads(value, object_pairs_hook=_pairs, parse_constant=_no_constant, parse_int=_Number, parse_float=_Number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, _Pairs):
        return None
    out = []
    for key, rec in _collapse(doc):
        if rec is None:
            out.append((key, None))
        elif isinstance(rec, _Pairs):
            out.append((key, [(n, _text(_plain(x))) for n, x in _collapse(rec)]))
        else:
            return None
    return out


def _plain(x):
    if isinstance(x, _Pairs):
        return {k: _plain(v) for k, v in _collapse(x)}
    if isinstance(x, list):
        return [_plain(v) for v in x]
    return x


def clean_label(label):
    return None if label is None else re.sub(r"[^A-Za-z0-9_]", "", label)


def tokenize_regex(text):
    return re.findall(r"[A-Za-z0-9_]+", text.lower())


def tokenize_whitespace(text):
    return text.lower().split()


def is_letters(token):
    return token.isalpha()


def split_of(key, seed=100):
    h = int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return "train" if h % 100 < 70 else "test"


def first_deliveries(rows):
    """Each line_id's earliest row (rows are dicts of mail_lines)."""
    best = {}
    for r in rows:
        b = best.get(r["line_id"])
        if b is None or r["arrived_at"] < b["arrived_at"]:
            best[r["line_id"]] = r
    return list(best.values())


def interval_start(ts, seconds=2):
    import datetime
    epoch = datetime.datetime(1970, 1, 1, tzinfo=ts.tzinfo)
    micros = (ts - epoch) // datetime.timedelta(microseconds=1)
    return epoch + datetime.timedelta(microseconds=micros - micros % (seconds * 1_000_000))


def decoded_records(rows):
    """(line_id, pos, feed, arrived_at, batch_start, subject, message, class) per accepted record."""
    out = []
    for r in first_deliveries(rows):
        dec = decode_line(r["value"])
        if not dec:
            continue
        for pos, (_, fields) in enumerate(dec):
            if fields is not None and len(fields) == 3:
                out.append((r["line_id"], pos, r["feed"], r["arrived_at"], interval_start(r["arrived_at"]),
                            fields[0][1], fields[1][1], fields[2][1]))
    return out


def remove_words(tokens, words):
    stop = {w.lower() for w in words}
    return [t for t in tokens if t.lower() not in stop]


def sgd_steps(rows, steps, eta=0.5, alpha=0.0001):
    """rows: list of (y, {term: count}).  Full-batch proximal steps from zero."""
    n = len(rows)
    w, b = {}, 0.0
    for _ in range(steps):
        grad, sum_y = {}, 0
        for y, x in rows:
            m = b + sum(w.get(t, 0.0) * c for t, c in x.items())
            if round(y * m, 9) < 1:
                sum_y += y
                for t, c in x.items():
                    grad[t] = grad.get(t, 0) + y * c
        new = {}
        for t in set(w) | set(grad):
            u = w.get(t, 0.0) + (eta / n) * grad.get(t, 0)
            v = max(abs(u) - eta * alpha, 0.0)
            if v:
                new[t] = v if u > 0 else -v
        w, b = new, b + (eta / n) * sum_y
    return w, b


def naive_bayes_report(train, test, tie_order, vocab_size=1 << 18):
    """Fit multinomial naive Bayes (smoothing 1) and report on ``test``.

    train/test: lists of (label, tokens); tie_order: labels, preferred first.
    Returns {class: (precision, recall, f1, support)} or a status string.
    """
    import math
    tf = {}
    for _, toks in train:
        for t in toks:
            tf[t] = tf.get(t, 0) + 1
    vocab = [t for t, _ in sorted(tf.items(), key=lambda kv: (-kv[1], kv[0]))[:vocab_size]]
    if not vocab:
        return "empty_vocabulary"
    vset = set(vocab)
    docs, nct, nc = {}, {}, {}
    for lab, toks in train:
        docs[lab] = docs.get(lab, 0) + 1
        for t in toks:
            if t in vset:
                nct[(lab, t)] = nct.get((lab, t), 0) + 1
                nc[lab] = nc.get(lab, 0) + 1
    n, k, v = len(train), len(docs), len(vocab)
    rank = {lab: i for i, lab in enumerate(tie_order)}
    preds = []
    for truth, toks in test:
        x = {}
        for t in toks:
            if t in vset:
                x[t] = x.get(t, 0) + 1
        best = None
        for lab in docs:
            s = math.log((docs[lab] + 1) / (n + k))
            s += sum(c * math.log((nct.get((lab, t), 0) + 1) / (nc.get(lab, 0) + v)) for t, c in x.items())
            key = (s, -rank[lab])
            if best is None or key > best[0]:
                best = (key, lab)
        preds.append((truth, best[1]))
    classes = {t for t, _ in preds} | {p for _, p in preds}
    out = {}
    for c in classes:
        tp = sum(1 for t, p in preds if t == c and p == c)
        support = sum(1 for t, _ in preds if t == c)
        predicted = sum(1 for _, p in preds if p == c)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out[c] = (prec, rec, f1, support)
    return out
