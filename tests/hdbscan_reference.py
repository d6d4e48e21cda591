"""Single-machine HDBSCAN hierarchy from spanning-tree edges, used as a reference in tests."""

import numpy as np

LAMBDA_CAP = 1e12


def to_lambda(w):
    w = np.asarray(w, dtype=np.float64)
    with np.errstate(divide="ignore"):
        return np.where(w > 1 / LAMBDA_CAP, 1.0 / np.where(w > 0, w, 1.0), LAMBDA_CAP)


def condense(u_ids: np.ndarray, v_ids: np.ndarray, w: np.ndarray, all_ids: np.ndarray, min_cluster_size: int):
    """Condensed tree, selection and labels from minimum-spanning-tree edges.

    Returns ``(point_rows, cluster_rows)``: per point (id, node, lambda, label),
    per cluster node (node, parent, birth, lambda_max, size, stability, selected, label).
    """
    n = len(all_ids)
    pos = {int(x): i for i, x in enumerate(all_ids)}
    order = np.lexsort((v_ids, u_ids, w))
    parent_uf = np.arange(n)
    comp_node = np.arange(n)
    size = np.ones(2 * n - 1 if n > 0 else 0, dtype=np.int64)
    left = np.full(max(n - 1, 0), -1, dtype=np.int64)
    right = np.full(max(n - 1, 0), -1, dtype=np.int64)
    dist = np.zeros(max(n - 1, 0))

    def find(x):
        root = x
        while parent_uf[root] != root:
            root = parent_uf[root]
        while parent_uf[x] != root:
            parent_uf[x], x = root, parent_uf[x]
        return root

    merges = 0
    for e in order:
        a, b = find(pos[int(u_ids[e])]), find(pos[int(v_ids[e])])
        if a == b:
            continue
        node = n + merges
        left[merges], right[merges], dist[merges] = comp_node[a], comp_node[b], w[e]
        size[node] = size[comp_node[a]] + size[comp_node[b]]
        parent_uf[a] = b
        comp_node[b] = node
        merges += 1
    if merges != n - 1:
        raise ValueError("spanning tree does not connect all points")

    point_node = np.full(n, -1, dtype=np.int64)
    point_lam = np.zeros(n)
    c_parent, c_birth, c_size, c_death = [-1], [0.0], [n], [0.0]
    c_children: list[list[int]] = [[]]
    c_leave_max = [0.0]
    c_leave_sum = [0.0]
    c_leave_cnt = [0]

    def leaves(node):
        out, stack = [], [node]
        while stack:
            x = stack.pop()
            if x < n:
                out.append(x)
            else:
                stack.append(left[x - n])
                stack.append(right[x - n])
        return out

    def fall_out(node, cluster, lam):
        pts = leaves(node)
        point_node[pts] = cluster
        point_lam[pts] = lam
        c_leave_max[cluster] = max(c_leave_max[cluster], lam)
        c_leave_sum[cluster] += lam * len(pts)
        c_leave_cnt[cluster] += len(pts)

    stack = [(2 * n - 2, 0)] if n > 1 else []
    while stack:
        node, cluster = stack.pop()
        while node >= n:
            i = node - n
            lam = float(to_lambda(dist[i]))
            l_node, r_node = left[i], right[i]
            sl, sr = size[l_node], size[r_node]
            if sl >= min_cluster_size and sr >= min_cluster_size:
                c_death[cluster] = lam
                for child, sz in ((l_node, sl), (r_node, sr)):
                    cid = len(c_parent)
                    c_parent.append(cluster)
                    c_birth.append(lam)
                    c_size.append(int(sz))
                    c_death.append(0.0)
                    c_children.append([])
                    c_leave_max.append(0.0)
                    c_leave_sum.append(0.0)
                    c_leave_cnt.append(0)
                    c_children[cluster].append(cid)
                    stack.append((child, cid))
                break
            if sl < min_cluster_size and sr < min_cluster_size:
                fall_out(l_node, cluster, lam)
                fall_out(r_node, cluster, lam)
                c_death[cluster] = lam
                break
            if sl < min_cluster_size:
                fall_out(l_node, cluster, lam)
                node = r_node
            else:
                fall_out(r_node, cluster, lam)
                node = l_node
        else:
            if node < n and n > 1:
                point_node[node] = cluster
                point_lam[node] = c_birth[cluster]

    k = len(c_parent)
    stability = np.zeros(k)
    lam_max = np.zeros(k)
    for c in range(k):
        born = c_birth[c]
        stab = c_leave_sum[c] - born * c_leave_cnt[c]
        kids = c_children[c]
        if kids:
            stab += sum(c_size[ch] for ch in kids) * (c_death[c] - born)
        stability[c] = stab
        lam_max[c] = max(c_leave_max[c], c_death[c] if kids else 0.0)

    selected = np.zeros(k, dtype=bool)
    best = stability.copy()
    for c in range(k - 1, 0, -1):
        kids = c_children[c]
        sub = sum(best[ch] for ch in kids)
        if kids and sub > stability[c]:
            best[c] = sub
        else:
            selected[c] = True
            todo = list(kids)
            while todo:
                d = todo.pop()
                selected[d] = False
                todo.extend(c_children[d])
    sel_of = np.full(k, -1, dtype=np.int64)
    for c in range(1, k):
        p = c
        while p > 0 and not selected[p]:
            p = c_parent[p]
        sel_of[c] = p if p > 0 and selected[p] else -1

    # Number selected clusters by their smallest member key.
    first_key = {}
    for i in range(n):
        node = point_node[i]
        s = sel_of[node] if node >= 0 else -1
        if s >= 0:
            key = int(all_ids[i])
            if s not in first_key or key < first_key[s]:
                first_key[s] = key
    label_of = {s: j for j, s in enumerate(sorted(first_key, key=lambda s: first_key[s]))}
    for c in range(1, k):
        if selected[c] and c not in label_of:
            label_of[c] = len(label_of)

    point_rows = []
    for i in range(n):
        node = int(point_node[i])
        s = sel_of[node] if node >= 0 else -1
        point_rows.append((int(all_ids[i]), node, float(point_lam[i]), int(label_of.get(s, -1)) if s >= 0 else -1))
    cluster_rows = []
    for c in range(k):
        s = sel_of[c] if c > 0 else -1
        cluster_rows.append((c, None if c == 0 else int(c_parent[c]), float(c_birth[c]), float(lam_max[c]),
                             int(c_size[c]), float(stability[c]), bool(selected[c]),
                             int(label_of[s]) if s >= 0 else -1))
    return point_rows, cluster_rows
