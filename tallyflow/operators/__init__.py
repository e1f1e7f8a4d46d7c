"""DataFrame-to-DataFrame building blocks: parsers, running sums, ledger, changelogs, transforms."""
