"""Which trained version of each classifier is served, decided round by round.

A round is ten batches. Before a round, what the classifiers have learned so far becomes
a candidate; both it and the served one score the round's posts, which neither has
learned, and the better one is served from the next round on.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.plans.classify import commit_nb_batches
from murmuration.plans.common import batches, is_labelled, post_vectors, posts
from murmuration.plans.versions import commit_linear_batches, count_all_versions
from murmuration.sources import fs, model_store
from murmuration.sources.tables import table_path

CLASSIFIERS = ("PA", "NB", "SGD")
ROUND_BATCHES = 10
#: Rounds scored in one join. Each of their posts is scored by all earlier candidates among them.
ROUNDS_AT_ONCE = 16
SCHEMA = "classifier string, round_no bigint, served bigint, n_rows bigint, served_right bigint, candidate_right bigint, promoted boolean"


def _store(spark: SparkSession, data_dir: str, root: str) -> tuple[str, dict[int, dict]]:
    """Folder of the decisions for this input, and those made so far by round."""
    base = f"{root.rstrip('/')}/served_models-{fs.fingerprint(spark, table_path(data_dir, 'posts'))}"
    return base, {int(n[5:]): json.loads(fs.read_text(spark, f"{base}/{n}")) for n in fs.list_names(spark, base) if n.startswith("round")}


def served_models(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, int]:
    """The candidate of each classifier that is served after the last decision ({} before the first one is ready).

    Candidate r is the stored version after the last batch before round r.
    """
    _, made = _store(spark, data_dir, root or model_store.default_root(spark))
    return made[max(made)]["served"] if made else {}


def _decide(round_no: int, served: dict[str, int], right: dict) -> dict:
    """One round's rows, and who is served after it. ``right`` gives (rows, rows right) by classifier and candidate."""
    rows, after = [], dict(served)
    for k in CLASSIFIERS:
        n, own = right.get((k, served[k]), (0, 0))
        _, other = right.get((k, round_no), (0, 0))
        if n:
            rows.append((k, round_no, served[k], n, own, other, other > own))
            after[k] = round_no if other > own else served[k]
    return {"rows": rows, "served": after}


def promote_models(spark: SparkSession, data_dir: str, root: str | None = None, upto: int | None = None) -> DataFrame:
    """Every decision so far: the served candidate, posts of the round that each got right, and whether the new one takes over.

    Goes on after the last stored decision (up to round ``upto``). Rounds count from the
    first candidate that has learned both labels; a round without labelled posts has no row.
    """
    root = root or model_store.default_root(spark)
    base, made = _store(spark, data_dir, root)
    labelled = posts(spark, data_dir, ["batch_no", "label"], is_labelled())
    span = labelled.groupBy("label").agg(F.min("batch_no").alias("first"), F.max("batch_no").alias("last")).collect()
    if len(span) == 2:
        ready = -(-max(r.first for r in span) // ROUND_BATCHES) + 1  # the first candidate that knows both labels
        last = -(-max(r.last for r in span) // ROUND_BATCHES)
        pending = range(max(made, default=ready - 1) + 1, min(last, upto or last) + 1)
        for i in range(0, len(pending), ROUNDS_AT_ONCE):
            served = made[max(made)]["served"] if made else dict.fromkeys(CLASSIFIERS, ready)
            made |= _decide_rounds(spark, data_dir, root, base, pending[i:i + ROUNDS_AT_ONCE], served)
    return spark.createDataFrame([tuple(r) for no in sorted(made) for r in made[no]["rows"]], SCHEMA)


def _decide_rounds(spark: SparkSession, data_dir: str, root: str, base: str, rounds: range, served: dict[str, int]) -> dict[int, dict]:
    """Decide consecutive rounds and store each decision."""
    nb_base, _ = commit_nb_batches(spark, data_dir, root)
    linear_base, states = commit_linear_batches(spark, data_dir, root, upto=ROUND_BATCHES * (rounds[-1] - 1))
    version = {r: max(v for v in states if v <= ROUND_BATCHES * (r - 1)) for r in {*served.values(), *rounds}}
    vec = post_vectors(spark, data_dir, ["batch_no", "label"], is_labelled() & batches(ROUND_BATCHES * (rounds[0] - 1) + 1, ROUND_BATCHES * rounds[-1]))
    number = F.ceil(F.col("batch_no") / ROUND_BATCHES).cast("int")
    newest = F.element_at(F.lit([version[r] for r in rounds]).cast("array<long>"), number - rounds[0] + 1)
    upto = max(version.values())
    counts = count_all_versions(vec.select("label", "vec", newest.alias("newest")), nb_base, linear_base,
                                {v: s for v, s in states.items() if v <= upto}, wanted=sorted(set(version.values())), newest="newest")
    found = {(r.classifier, r.version, r.newest): (r.cm00 + r.cm04 + r.cm40 + r.cm44, r.cm00 + r.cm44) for r in counts.collect()}
    made = {}
    for r in rounds:
        # rounds without posts share their candidate with the next one, which alone has counts
        empty = r < rounds[-1] and version[r] == version[r + 1]
        right = {} if empty else {(k, c): found[k, version[c], version[r]] for k in CLASSIFIERS for c in version if (k, version[c], version[r]) in found}
        made[r] = _decide(r, served, right)
        served = made[r]["served"]
        fs.write_text(spark, f"{base}/round{r:06d}", json.dumps(made[r]))
    return made
