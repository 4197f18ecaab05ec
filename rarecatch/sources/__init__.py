"""Sources and sinks: landed files, CSV, prepared splits, the model registry and bundles."""
