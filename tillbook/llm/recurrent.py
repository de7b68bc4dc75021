"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, unit, sequence), so both directions are computed in one
matrix product and each gate is a contiguous block.
"""

import numpy as np

from tillbook.llm.learning import sigmoid

_MASKED_LOGIT = -1e9


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialize weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "readout": sample_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, sequence, feature); see :attr:`logits`.

    ``present`` is the attention mask: true for the steps of each sequence that can be attended to.
    """

    def __init__(
        self, weights: dict[str, np.ndarray], inputs: np.ndarray, present: np.ndarray
    ):
        num_steps, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights, self._tape = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = states = np.zeros(
            (num_steps + 1, 2, hidden_size, batch_size), inputs.dtype
        )
        for step in range(num_steps):
            input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ states[step]
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            states[step + 1] = candidate + update * (states[step] - candidate)
            self._tape.append((update, reset, candidate_proj, candidate))

        self._outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        attn_scores = np.where(
            present, weights["attention"] @ self._outputs, _MASKED_LOGIT
        )
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("ts,tus->us", self._attention, self._outputs)
        self.logits = weights["readout"] @ self._pooled + weights["bias"]

    def backward(
        self, d_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate ``d_logits`` and return the weight and input gradients."""
        weights, states = self._weights, self._states
        hidden_size = states.shape[2]
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (
            weights["readout"] @ (self._outputs - self._pooled)
        )
        d_outputs = (
            weights["readout"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_input_projs = []
        d_hidden_projs = []
        d_recurrent_state = 0
        for step, (update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._tape))
        ):
            d_state = d_states[step] + d_recurrent_state
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_projs.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_projs.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_recurrent_state = (
                d_state * update + weights["recurrent"].mT @ d_hidden_projs[-1]
            )
        d_input_proj = np.stack(d_input_projs[::-1])
        d_hidden_proj = np.stack(d_hidden_projs[::-1])

        d_inputs = d_input_proj.mT @ weights["input"]
        gradients = {
            "input": (d_input_proj @ self._inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("ts,tus->u", d_attn_scores, self._outputs),
            "readout": self._pooled @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
