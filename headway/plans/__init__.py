"""End-to-end products: stop events (silver), route and stop reliability
(gold), the live views built from them, and the nightly refinement run."""
