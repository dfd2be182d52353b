SELECT
    *,
    hours_expected - hours_present AS hours_missing,
    ((20000 * hours_ok + hours_expected) // (2 * hours_expected)) / 100 AS pct_usable
FROM coverage
