"""MLlib pipelines for the pump detectors: scaling, training, persistence, scoring, evaluation."""
