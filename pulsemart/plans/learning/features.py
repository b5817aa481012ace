"""Shared model helpers: session features, the train/test split and the convergence check."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fits normally converge in a few dozen iterations. Reaching this limit is treated as an error.
MAX_ITERATIONS = 1000


def require_convergence(iterations: int, max_iterations: int) -> None:
    """Raise ``RuntimeError`` if a fit hit its iteration limit, so no unconverged model is used."""
    if iterations >= max_iterations:
        raise RuntimeError(f"the fit has not converged in {max_iterations} rounds")


def build_session_features(*names: str) -> dict[str, Column]:
    """Return the requested derived feature columns, keyed by name.

    Rates are clipped to physiologically plausible ranges so data entry errors do not dominate a model.
    """
    kcal_per_beat = "calories / duration_hours / avg_bpm / sqrt(weight_kg / 70)"
    feature_exprs = {
        "is_male": "double(gender = 'Male')",
        "log_hours": "ln(duration_hours)",
        "log_bpm": "ln(avg_bpm)",
        "log_weight": "ln(weight_kg)",
        "usual_log_hours": "ln(greatest(duration_hours, 0.2))",
        "peak_margin": "least(greatest(max_bpm - avg_bpm, 0), 80)",
        "burn_rate": f"least(greatest({kcal_per_beat}, 1), 8)",
        "water_rate": "least(water_liters / duration_hours, 4)",
    }
    return {name: F.expr(feature_exprs[name]) for name in names}


def assign_train_test_split(id_column: str) -> Column:
    """Assign ids divisible by five to 'test' and the rest to 'train'. Both splits are scored."""
    return F.expr(f"if({id_column} % 5 = 0, 'test', 'train')")
