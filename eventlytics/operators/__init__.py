"""DataFrame operators: validation, analyses, dashboard tiles, behaviour and audits."""
