SELECT *, place <= 50 AS selected FROM {fused}
