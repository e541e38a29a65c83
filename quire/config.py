"""Defaults shared by the ingest, index and search jobs.

The values below fix observable behaviour (window sizes, default names, report
limits), so they are kept together and spelled out as plain literals.
"""

# Sliding-window chunking: 500-word windows that overlap by 50 words.
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50

# Folder whose PDF files an ingest reads, as file listings name it.
PAPERS_ROOT = "file:/data/papers/"

# Collection the search front ends use when a request names none.
DEFAULT_COLLECTION = "academic_papers_collection"

# Collection the hashing-encoder index jobs write by default, and its width.
HASHED_COLLECTION = "hashed_papers_384"
HASHED_DIMENSION = 384
HASHING_ENCODER_NAME = "feature-hashing-md5-384"

# Number of hits a search returns when the request does not say.
DEFAULT_TOP_K = 10

# Snippets shown in reports are cut to this many characters, "..." included.
SNIPPET_LIMIT = 220

# Question the command-line front end asks when it is given a blank query.
DEFAULT_QUESTION = "¿Qué metodologías se usan para procesar series de tiempo?"

# Query the index smoke run asks after building its collection.
SMOKE_QUERY = "contrastive retrieval of long documents"

# Error text the tool front end returns for a blank query.
MISSING_QUERY_ERROR = "Missing query argument."

# Every collection is scored by cosine distance.
METRIC = "cosine"

# Largest number of records one upsert request carries.
UPSERT_BATCH_SIZE = 100
