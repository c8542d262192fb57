"""DataFrame-to-DataFrame jobs: selection, comment extraction, measures, groups, series and summaries."""
