"""Load pipelines: validated loads, dated snapshot loads, incremental copies and the monthly trip run."""
