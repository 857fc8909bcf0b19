"""Table jobs: guarded loads, day reloads, archive exports, verification and reports."""
