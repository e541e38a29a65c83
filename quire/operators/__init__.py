"""DataFrame operators: staging, embedding, PDF extraction, upserts, search
and report shaping."""
