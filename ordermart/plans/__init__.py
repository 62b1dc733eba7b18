"""Multi-step jobs that build, test, publish and incrementally update the warehouse."""
