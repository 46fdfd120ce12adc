"""DataFrame -> DataFrame steps of the crop and sales jobs."""
