"""Generic DataFrame operators: ranking, division, pairs, statistics, audits and cleaning."""
