"""A seed that fails is recorded as failed and does not stop the other seeds."""
from logsift.plans import detection


def test_failed_seed_does_not_stop_the_sweep(spark, sf0001, tmp_path, monkeypatch):
    real = detection.train_baseline

    def flaky(rows, key_cols, label_col, seed, cv, out_dir):
        if seed == 7:
            raise RuntimeError("this seed is made to fail for the test")
        return real(rows, key_cols, label_col, seed=seed, cv=cv, out_dir=out_dir)

    monkeypatch.setattr(detection, "train_baseline", flaky)
    out = detection.seed_sweep(spark, sf0001, seeds=(7, 42), cv=2, out_dir=str(tmp_path / "sweep"))
    rows = {r.seed: r for r in out.collect()}
    assert rows[7].status == "failed" and rows[7].n_train is None
    assert rows[42].status == "ok" and rows[42].n_train + rows[42].n_test == 2652
    assert (tmp_path / "sweep" / "seed=42" / "model").exists()
