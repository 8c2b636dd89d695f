"""Multi-step jobs that read and write storage: versioned layers, the daily
refresh with its quality gates, validation history, merges and incremental
rewrites."""
