"""Table operators: ``DataFrame -> DataFrame`` functions over all series at once."""
