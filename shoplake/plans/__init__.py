"""Table-changing jobs: store setup with quarantine, all-or-nothing appends,
de-duplicated and clustered copies, and incremental loads of arriving files."""
