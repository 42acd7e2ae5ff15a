"""Best unrated items against a comparison of every user with every item."""

import numpy as np

from reelpulse.operators.recommend import best_unrated


def test_each_user_gets_the_best_unrated_items(spark):
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(40, 4)).astype("float32"), rng.normal(size=(2500, 4)).astype("float32")
    items[1::2] = items[::2]  # every item has a twin of equal score
    rated = [(u, i) for u in range(40) for i in (range(2500) if u == 0 else range(3, 2500) if u == 1 else range(u, 2500, 3))]
    rated += [(5, 9_999)]  # not among the items
    ids = {i: 5_000_000_000 - i for i in range(2500)}
    rows = best_unrated(
        spark.createDataFrame([(u, f.tolist()) for u, f in enumerate(users)], "user int, features array<float>"),
        spark.createDataFrame([(i, ids[i], f.tolist()) for i, f in enumerate(items)], "item int, item_id long, features array<float>"),
        spark.createDataFrame(rated, "user int, item int"), k=5, items_per_block=1000).collect()
    found, done = {}, set(rated)
    for r in sorted(rows, key=lambda r: (r.user, r["rank"])):
        found.setdefault(r.user, []).append(r.item_id)
    score = (users.astype("float64") @ items.T.astype("float64")).astype("float32")
    for u in range(40):
        left = sorted((-score[u, i], ids[i]) for i in range(2500) if (u, i) not in done)
        assert found.get(u, []) == [i for _, i in left[:5]]
