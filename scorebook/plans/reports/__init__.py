"""The four published reports and the pipeline that validates and publishes them."""
